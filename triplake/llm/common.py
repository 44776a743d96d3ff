"""Expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.session import fresh_dir

#: Words are runs of anything but ASCII white space.
WHITE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"

#: A side of a join is broadcast up to this measured size; beyond it the join shuffles.
BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` uses it, also inside its own lambdas."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the cluster's shared folder.

    The table survives lost executors, and its file sizes tell the optimizer how
    large it is; a checkpointed plan would keep the estimates of what it came from.
    """
    path = fresh_dir(df.sparkSession, "corpus-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes, with all that is nested in it."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 16
    elif isinstance(kind, T.StructType):
        size = sum((measured(value[field.name], field.dataType) for field in kind.fields), F.lit(16))
    elif isinstance(kind, T.ArrayType):
        fixed = not isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType))
        add = lambda total, x: total + measured(x, kind.elementType).cast("long")
        size = 16 + (8 * F.size(value) if fixed else F.aggregate(value, F.lit(0).cast("long"), add))
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(8))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its measured size is within ``limit``.

    Larger tables are returned as they are, so that the join shuffles both sides.
    """
    row = sum((measured(df[field.name], field.dataType) for field in df.schema.fields), F.lit(16))
    size = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def drop_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` occurs in the one-column table ``ids``."""
    dropped = free_name(docs, "dropped_key")
    return docs.join(broadcast_if_small(stored(ids.toDF(dropped))), docs[key] == F.col(dropped), "left_anti")
