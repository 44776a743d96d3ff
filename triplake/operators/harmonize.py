"""Bring the yellow and green feeds into one trip table.

Binding is always by column name: green lists its columns in another order
than yellow, and a positional union would silently mislabel them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schemas import GREEN, TRIP_COLUMNS, YELLOW, ServiceSpec


def rename_timestamps(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Rename a feed's pickup and dropoff columns to ``pickup_datetime`` and
    ``dropoff_datetime``; names the frame lacks are left alone."""
    return df.withColumnsRenamed(spec.renames())


def harmonize_feed(df: DataFrame, spec: ServiceSpec, keep: list[str] = ()) -> DataFrame:
    """Project one feed onto the shared 18-column trip schema and tag it with
    its service; ``keep`` names extra columns carried after the tag.  Values
    keep their meaning; integer counts become doubles."""
    renamed = rename_timestamps(df, spec)
    return renamed.select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in TRIP_COLUMNS],
        F.lit(spec.name).alias("service_type"),
        *keep,
    )


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; repeated rows are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def harmonized_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """One trip table from the yellow and green feeds, tagged by service."""
    return union_feeds([harmonize_feed(yellow, YELLOW), harmonize_feed(green, GREEN)])


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    return T.StringType()


def common_columns_union(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Union over exactly the columns both feeds share after renaming.

    Names are matched case-sensitively and kept in green's order; a column
    whose types differ between the feeds is widened (int and double give
    double).  ``service_type`` is appended.
    """
    y = rename_timestamps(yellow, YELLOW)
    g = rename_timestamps(green, GREEN)
    y_types = {f.name: f.dataType for f in y.schema.fields}
    g_fields = [(f.name, f.dataType) for f in g.schema.fields]
    shared = [(name, _wider(dtype, y_types[name])) for name, dtype in g_fields if name in y_types]

    def project(df: DataFrame, service: str) -> DataFrame:
        return df.select(
            *[F.col(name).cast(dtype).alias(name) for name, dtype in shared],
            F.lit(service).alias("service_type"),
        )

    return project(y, YELLOW.name).unionByName(project(g, GREEN.name))
