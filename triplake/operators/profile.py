"""Numeric column profiles: count, mean, standard deviation, min, quartiles, max.

Exact quartiles are found without gathering or sorting a column's values: a
quantile sketch bounds each quartile, and only the values between the bounds are
looked at again.  Approximate quartiles use ``percentile_approx``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)
#: Values that a sketch keeps; a task holds up to four sketches per column.
SKETCH_SIZE = 4096
PROFILE_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _moments(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).alias(f"{c}__count"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_samp(x).alias(f"{c}__std"),
        F.min(F.col(c)).cast("double").alias(f"{c}__min"),
        F.max(F.col(c)).cast("double").alias(f"{c}__max"),
    ]


def _value(c: str) -> Column:
    """A column as double, with NaN left out."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def sketched(spark: SparkSession, sketches: list[bytes], fractions: list[list[float]]) -> list[list[float]]:
    """The values that some sketches have at given fractions of their ranks."""
    row = spark.createDataFrame([tuple(sketches)], ", ".join(f"s{k} binary" for k in range(len(sketches))))
    at = lambda wanted: F.array(*(F.lit(min(1.0, max(0.0, f))) for f in wanted))
    return list(row.select(*(F.kll_sketch_get_quantile_double(f"s{k}", at(wanted)).alias(f"q{k}") for k, wanted in enumerate(fractions))).first())


@dataclass
class Search:
    """One quantile that is being looked for between two values of its column.

    The ``ranks`` are the places, from 0, of the two values between which it is interpolated.
    """

    column: str
    ranks: tuple[int, int]
    low: float = -math.inf
    high: float = math.inf
    found: dict[int, float] = field(default_factory=dict)


def narrow(df: DataFrame, searches: list[Search], size: int) -> None:
    """Read the table once, and find each search's values or bring its bounds closer together.

    Values beyond the bounds are only counted.  Those in between go into a sketch of ``size``, which
    knows them all exactly if they are not more.
    """
    counts = []
    for k, s in enumerate(searches):
        x = _value(s.column)
        counts += [F.count_if(test).alias(f"{name}{k}") for name, test in (("b", x < s.low), ("l", x <= s.low), ("h", x < s.high), ("e", x <= s.high))]
        counts.append(F.kll_sketch_agg_double(F.when((x > s.low) & (x < s.high), x), F.lit(size)).alias(f"s{k}"))
    row = df.agg(*counts).first()
    asked = []
    for k, s in enumerate(searches):
        below, to_low, to_high, to_end = (row[f"{name}{k}"] for name in "blhe")
        for rank in set(s.ranks) - s.found.keys():
            if below <= rank < to_low:
                s.found[rank] = s.low
            elif to_high <= rank < to_end:
                s.found[rank] = s.high
        open_ranks = sorted(set(s.ranks) - s.found.keys())
        inside = to_high - to_low
        if open_ranks and open_ranks[0] < below:  # a sketch may err, rarely, beyond its margin
            s.low = -math.inf
        elif open_ranks and open_ranks[-1] >= to_end:
            s.high = math.inf
        elif open_ranks:
            margin = 0 if inside <= size else rank_margin(size)
            places = [(rank - to_low + 0.5) / inside for rank in open_ranks]
            asked.append((s, open_ranks, inside <= size, row[f"s{k}"], [places[0] - margin, places[-1] + margin]))
    if asked:
        values = sketched(df.sparkSession, [a[3] for a in asked], [a[4] for a in asked])
        for (s, open_ranks, exact, *_), (first, last) in zip(asked, values):
            if exact:
                s.found |= {open_ranks[0]: first, open_ranks[-1]: last}
            else:
                s.low, s.high = first, last


def rank_margin(size: int) -> float:
    """Twice the share of ranks by which a sketch of ``size`` errs at most in 99 of 100 cases."""
    return 2 * 2.296 / size**0.9021


def numeric_profile(df: DataFrame, cols: list[str] | None = None, size: int = SKETCH_SIZE) -> DataFrame:
    """Profile with exact quartiles, interpolated at rank ``q * (count - 1)`` (as pandas ``describe``).

    A first read takes the moments and a sketch of each column, which bounds every quartile from
    both sides.  A second read counts what lies beyond the bounds and looks only at the values in
    between.  These are exactly known after two reads up to some hundred thousand rows for the
    default ``size``, and each further read is enough for a few hundred times as many.
    No rows are shuffled and no task holds more than the sketches.  NaN is larger than any number.
    """
    cols = cols or numeric_columns(df)
    sketch = lambda c: [F.kll_sketch_agg_double(_value(c), F.lit(size)).alias(f"{c}__sketch"), F.count(_value(c)).alias(f"{c}__numbers")]
    stats = df.agg(*(m for c in cols for m in (*_moments(c), *sketch(c)))).first()
    filled = [c for c in cols if stats[f"{c}__numbers"]]
    margin = rank_margin(size)
    bounds = dict(zip(filled, sketched(df.sparkSession, [stats[f"{c}__sketch"] for c in filled], [[q + side for q in QUARTILES for side in (-margin, margin)]] * len(filled)))) if filled else {}
    searches: dict[tuple[str, float], Search] = {}
    for c in cols:
        for k, q in enumerate(QUARTILES):
            place = q * (stats[f"{c}__count"] - 1)
            ranks = (math.floor(place), math.ceil(place))
            if stats[f"{c}__count"]:
                searches[c, q] = Search(c, ranks, *(bounds[c][2 * k : 2 * k + 2] if c in bounds else ()))
                searches[c, q].found = {rank: math.nan for rank in ranks if rank >= stats[f"{c}__numbers"]}
    while unknown := [s for s in searches.values() if not s.found.keys() >= set(s.ranks)]:
        narrow(df, unknown, size)

    def quartile(c: str, q: float) -> float | None:
        if (c, q) not in searches:
            return None
        (low, high), found = searches[c, q].ranks, searches[c, q].found
        part = q * (stats[f"{c}__count"] - 1) - low
        return found[low] + (found[high] - found[low]) * part if part else found[low]

    rows = [
        (c, *(stats[f"{c}__{name}"] for name in ("count", "mean", "std", "min")), *(quartile(c, q) for q in QUARTILES), stats[f"{c}__max"])
        for c in cols
    ]
    kinds = ["string", "bigint", *["double"] * 7]
    return df.sparkSession.createDataFrame(rows, ", ".join(f"`{name}` {kind}" for name, kind in zip(PROFILE_COLUMNS, kinds)))


def numeric_profile_approx(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Profile with approximate quartiles from ``percentile_approx``.

    Count, mean, std, min and max stay exact; each quartile is a value of the
    column whose rank is within about ``1/accuracy`` of the count from the
    wanted rank.  Memory per task is bounded by ``accuracy``.  Everything is
    one global aggregate: a single pass over the table.
    """
    cols = cols or numeric_columns(df)
    aggs = [m for c in cols for m in _moments(c)] + [
        F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"{c}__q") for c in cols
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*rows))).select(*PROFILE_COLUMNS)
