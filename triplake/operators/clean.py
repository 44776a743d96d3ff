"""Row-level cleaning rules with their before-and-after audit counts.

Audit counts are collected with ``DataFrame.observe``: they ride along with
whatever action writes or reads the result, so cleaning never costs an extra
pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def passenger_metrics(column: str = "passenger_count") -> list[Column]:
    """Row count, missing count and zero count of a passenger column.

    A missing value is never counted as a zero.
    """
    c = F.col(column)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull() | F.isnan(c)).alias("missing"),
        F.count_if(c == 0).alias("zero"),
    ]


def observed(df: DataFrame, name: str, column: str = "passenger_count") -> tuple[DataFrame, Observation]:
    """Attach passenger audit counts to ``df``; read them after an action."""
    obs = Observation(name)
    return df.observe(obs, *passenger_metrics(column)), obs


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Remove rows whose passenger count is 0; a missing count is kept.

    Uses a null-safe comparison: a plain ``!= 0`` would drop missing counts
    too.  The predicate reaches the Parquet scan as a pushed filter.
    """
    return df.where(~F.col(column).eqNullSafe(0))


def fill_missing_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Replace a missing passenger count with 0; no row is dropped."""
    return df.fillna(0, subset=[column])


def drop_zero_passengers_audited(
    df: DataFrame, column: str = "passenger_count"
) -> tuple[DataFrame, Observation, Observation]:
    """``drop_zero_passengers`` with zero and missing counts observed before
    and after the filter."""
    before_df, before = observed(df, "zero_passengers_before", column)
    after_df, after = observed(drop_zero_passengers(before_df, column), "zero_passengers_after", column)
    return after_df, before, after


def fill_missing_passengers_audited(
    df: DataFrame, column: str = "passenger_count"
) -> tuple[DataFrame, Observation, Observation]:
    """``fill_missing_passengers`` with missing counts observed before and after."""
    before_df, before = observed(df, "missing_passengers_before", column)
    after_df, after = observed(fill_missing_passengers(before_df, column), "missing_passengers_after", column)
    return after_df, before, after
