"""Give all periods of a lake one schema.

Monthly files whose types were inferred one by one disagree: a column without values is
text in one month and a number in the next, and no single read takes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.plans.apart import apart
from triplake.plans.lake import PERIOD_COLUMNS
from triplake.sinks.files import write_periods


def period_schemas(spark: SparkSession, lake_root: str) -> dict[str, T.StructType]:
    """The column types of each period folder; only partition columns are scanned to find the folders."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    folders = [r["folder"] for r in spark.read.parquet(lake_root).select(folder).distinct().collect()]
    return {f: spark.read.parquet(f).schema for f in sorted(folders)}


def exact(value: Column, given: T.DataType, wanted: T.DataType, name: str) -> Column:
    """``value`` as type ``wanted``; the job fails if that would change or lose it."""
    if given == wanted:
        return value
    cast = value.try_cast(wanted)
    changed = cast.isNull() if isinstance(given, T.StringType) else ~cast.try_cast(given).eqNullSafe(value)
    failure = F.raise_error(F.concat(F.lit(f"{name} does not fit {wanted.simpleString()}: "), value.cast("string"))).cast(wanted)
    return F.when(value.isNotNull() & changed, failure).otherwise(cast)


def repair_lake(spark: SparkSession, lake_root: str, target_root: str, schema: T.StructType) -> tuple[DataFrame, dict[str, str]]:
    """Write every period of ``{lake_root}/year=YYYY/month=M`` in ``schema`` to ``target_root``.

    Returns ``(column_name, data_type, periods)`` for the columns whose types differ between
    periods, and the error of each period folder with a value that does not fit; such a
    period is left out of the target.  Columns that a period lacks are null there.  The old lake is only
    read, so a repair that was interrupted can be run again.
    """
    found = period_schemas(spark, lake_root)
    alike: dict[tuple, list[str]] = {}
    for folder, given in found.items():
        alike.setdefault(tuple((f.name, f.dataType) for f in given), []).append(folder)
    failed: dict[str, str] = {}
    for columns, folders in alike.items():
        types = dict(columns)

        def rewrite(some: list[str]) -> dict:
            rows = spark.read.option("basePath", lake_root).parquet(*some)
            bound = [exact(F.col(f.name), types[f.name], f.dataType, f.name) if f.name in types else F.lit(None).cast(f.dataType) for f in schema]
            write_periods(rows.select(*(c.alias(f.name) for c, f in zip(bound, schema)), *PERIOD_COLUMNS), target_root, PERIOD_COLUMNS)
            return dict.fromkeys(some)

        failed |= apart(folders, rewrite)[1]
    periods: dict[tuple[str, str], int] = {}
    for given in found.values():
        for f in given:
            periods[f.name, f.dataType.simpleString()] = periods.get((f.name, f.dataType.simpleString()), 0) + 1
    names = [name for name, _ in periods]
    differing = [(name, kind, n) for (name, kind), n in periods.items() if names.count(name) > 1]
    return spark.createDataFrame(differing, "column_name string, data_type string, periods int"), failed
