"""Column expressions built only from Spark's built-in functions.

All of them stay inside the JVM and whole-stage code generation; none depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First instant of the month of a zone-less timestamp, as timestamp_ntz."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """A zone-less timestamp cut to the start of its hour, as timestamp_ntz.

    Built from the timestamp's own fields so that no time zone is applied;
    a wall-clock hour that does not exist in some zone is kept as it is.
    """
    col = _col(c)
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def date_of(c: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(c))


def list_sum(c: str | Column) -> Column:
    """Sum of an integer list: 0 for an empty list, null for a null list or
    when any element is null (null propagates through the addition)."""
    return F.aggregate(_col(c), F.lit(0), lambda acc, x: acc + x)


def period_from_source_file(c: str | Column) -> tuple[Column, Column]:
    """Year and month named by a monthly file name such as
    ``yellow_tripdata_2021-03.parquet`` or ``..._2021_03-000.csv.gz``."""
    col = _col(c)
    pattern = r"_tripdata_(\d{4})[-_](\d{2})"
    year = F.regexp_extract(col, pattern, 1)
    month = F.regexp_extract(col, pattern, 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime``.

    Built from its text, so neither the session time zone nor the Python
    process's zone shifts it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one zone-less timestamp to another, as a double.

    The difference is taken field by field from the interval, so no time zone's
    daylight saving enters it.
    """
    gap = _col(end) - _col(start)
    part = lambda name: F.extract(F.lit(name), gap).cast("double")
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
