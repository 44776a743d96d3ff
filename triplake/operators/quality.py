"""Data-quality reports over loaded trip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import month_start, period_from_source_file


def passenger_quality_counts(feeds: dict[str, DataFrame], column: str = "passenger_count") -> DataFrame:
    """Per service and source file: rows, missing and zero passenger counts.

    ``feeds`` maps a service name to its trip table.  A null is never counted
    as a zero.
    """
    rows = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(service).alias("service_type"), "source_file", F.col(column).cast("double").alias("p"))
            for service, df in feeds.items()
        ],
    )
    return rows.groupBy("service_type", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("p").isNull()).cast("bigint").alias("missing_passengers"),
        F.count_if(F.col("p") == 0).cast("bigint").alias("zero_passengers"),
    )


def load_audit(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Row count and column types for each loaded file.

    One row per (file, column): the column's 1-based position, its name, its
    Spark type name and the file's row count.  Rows are counted with one
    aggregate per file; the column list is known from the schema and is
    expanded with a generator, not a join.
    """
    described = [
        F.struct(
            F.lit(pos).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    counts = df.groupBy(file_column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        F.col(file_column).alias("source_file"),
        F.inline(F.array(*described)),
        "row_count",
    ).select("source_file", "position", "column_name", "data_type", "row_count")


def out_of_period_trips(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Trips whose pickup month differs from the month their file was
    published for, counted per service, file and pickup month.

    ``feeds`` maps a service name to ``(trips, pickup column)``.  A null pickup
    counts as out of period.
    """
    parts = []
    for service, (df, pickup) in feeds.items():
        year, month = period_from_source_file("source_file")
        parts.append(
            df.select(
                F.lit(service).alias("service_type"),
                "source_file",
                F.make_date(year, month, F.lit(1)).alias("file_month"),
                month_start(pickup).alias("pickup_month"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    late = rows.where(
        F.col("pickup_month").isNull()
        | ~F.col("pickup_month").eqNullSafe(F.col("file_month").cast("timestamp_ntz"))
    )
    return late.groupBy("service_type", "source_file", "file_month", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips")
    )


def trip_anomalies(
    feeds: dict[str, tuple[DataFrame, str, str]],
    max_distance: float = 500.0,
    first_year: int = 2019,
    last_year: int = 2022,
) -> DataFrame:
    """Per service and source file, counts of implausible trips.

    ``feeds`` maps a service name to ``(trips, pickup column, dropoff
    column)``.  Counted: dropoff at or before pickup, trips longer than a
    day, zero distance, distance above ``max_distance`` miles, refunds
    (negative total) and pickups outside ``first_year``..``last_year``.
    """
    parts = [
        df.select(
            F.lit(service).alias("service_type"),
            "source_file",
            F.col(pickup).alias("pickup"),
            F.col(dropoff).alias("dropoff"),
            F.col("trip_distance").cast("double").alias("distance"),
            F.col("total_amount").cast("double").alias("total"),
        )
        for service, (df, pickup, dropoff) in feeds.items()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    year = F.year("pickup")
    return rows.groupBy("service_type", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("dropoff") <= F.col("pickup")).cast("bigint").alias("dropoff_not_after_pickup"),
        F.count_if(F.col("dropoff") > F.col("pickup") + F.expr("INTERVAL 1 DAY")).cast("bigint").alias("longer_than_a_day"),
        F.count_if(F.col("distance") == 0).cast("bigint").alias("zero_distance"),
        F.count_if(F.col("distance") > max_distance).cast("bigint").alias("long_distance"),
        F.count_if(F.col("total") < 0).cast("bigint").alias("refunds"),
        F.count_if((year < first_year) | (year > last_year)).cast("bigint").alias("outside_years"),
    )


def repeated_rows(feeds: dict[str, DataFrame], file_column: str = "source_file") -> DataFrame:
    """Per service and file: rows that repeat another row of the same file
    exactly, and how many distinct rows are repeated.

    Rows are grouped on all their columns; partial aggregation collapses the
    copies of a row on each task before the shuffle, so even a row repeated
    millions of times moves as one partial count per task.
    """
    parts = []
    for service, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.groupBy(file_column).agg(
                F.sum("_copies").alias("trips"),
                F.sum(F.when(F.col("_copies") > 1, F.col("_copies") - 1).otherwise(0)).cast("bigint").alias("repeated_rows"),
                F.count_if(F.col("_copies") > 1).cast("bigint").alias("distinct_repeated"),
            ).select(F.lit(service).alias("service_type"), F.col(file_column).alias("source_file"), "trips", "repeated_rows", "distinct_repeated")
        )
    return reduce(DataFrame.unionByName, parts)


def deduplicated(df: DataFrame) -> DataFrame:
    """Rows of a trip table with exact repeats kept once.

    Rows are compared on all their columns, the source file included, so
    only copies within one file collapse.  Planned as an aggregate, so the
    copies of a row collapse on each task before the shuffle.
    """
    return df.dropDuplicates()


def reconcile_loads(source: DataFrame, loaded: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per file, rows that a loaded table lacks and rows that it has too often.

    Rows match when all columns of ``source`` are equal, null equal to null; each distinct
    row is compared by its number of copies on both sides.  Both tables are counted
    in one aggregate over their union, which takes repeated rows together on each
    task before the shuffle.
    """
    columns = source.columns
    side = lambda df, name: df.select(*columns, F.lit(name).alias("_side"))
    copies = side(source, "lake").unionByName(side(loaded, "warehouse")).groupBy(*columns).agg(
        F.count_if(F.col("_side") == "lake").alias("_lake"), F.count_if(F.col("_side") == "warehouse").alias("_warehouse")
    )
    surplus = F.col("_warehouse") - F.col("_lake")
    return copies.groupBy(F.col(file_column).alias("source_file")).agg(
        F.sum("_lake").alias("lake_rows"),
        F.sum("_warehouse").alias("warehouse_rows"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("surplus_rows"),
    )
