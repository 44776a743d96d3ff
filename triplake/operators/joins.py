"""Join helpers: broadcast a side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in bytes, that is copied to every executor.
BROADCAST_BYTES = 64 << 20


def is_small(dim: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``dim``, written out as text, take at most ``max_bytes``."""
    row = F.octet_length(F.to_json(F.struct(*dim.columns))).cast("long")
    return (dim.agg(F.sum(row)).first()[0] or 0) <= max_bytes


def bounded_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when it takes at most ``max_bytes``;
    otherwise leave the join to a shuffle join under adaptive execution."""
    return F.broadcast(dim) if is_small(dim, max_bytes) else dim


def materialized_small_side(dim: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a small derived side (per-file headers, per-split offsets),
    then measure the stored copy: the side is computed from the big input
    once, and the check reads only the stored rows."""
    from triplake.session import shared_root

    shared_root(dim.sparkSession)
    return bounded_broadcast(dim.checkpoint(eager=True), max_bytes)
