"""Mixing of sources to target weights by weighted fair queueing.

Documents of each source queue in a shuffled order.  A document's virtual finish
time is the number of words its source has sent up to and including it, divided by
the source's target.  Sent in the order of these times, all sources progress at the
rate of their targets, and the mix can be cut at any total: it is cut at the
budget.  Small sources are read up to ``max_passes`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.common import SPACES, WHITE, broadcast_if_small, free_name, stored

SHARE = 1.5
MAX_PASSES = 2
#: Rows whose words one task adds up in order; the number of such blocks grows with the input.
BLOCK_ROWS = 4_000
#: Steps of virtual time in which the cut is searched before it is placed exactly.
STEPS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    trimmed = F.trim(F.translate(F.coalesce(text, F.lit("")), WHITE, " " * len(WHITE)))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``(source, source_size)`` with the weights dealt in turn by code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))


def targets(sources: DataFrame, share: float = SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds each source's ``target``: ``share`` of all words dealt by weight.

    No target is above ``max_passes`` times its source; what is above goes to the
    others by weight, until none is above.  With sources ordered by how soon they
    fill up, that is one running sum: the level at which the rest is dealt is the
    first that the next source can still hold.  The table has one row per source.
    """
    cap = max_passes * F.col("source_size")
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rest = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", rest / open_weight).withColumn("place", F.row_number().over(filled))
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.col("place"))
    level = F.min_by("level", fits).over(everyone)
    target = F.least(cap.cast("double"), F.coalesce(level * F.col("weight"), cap.cast("double")))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def queue(sizes: DataFrame, sources: DataFrame, seed: int = 7) -> DataFrame:
    """Adds to ``(doc_id, source, size)`` the words its source has sent up to each row.

    The running sum is split into blocks of the shuffled order, so that a source
    holding most rows is summed by many tasks.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    blocks = max(1, -(-sizes.count() // BLOCK_ROWS))
    # The order is even over all longs, so equal steps of it hold equally many rows.
    rows = sizes.withColumn("order", order).withColumn("block", F.floor((F.col("order") / 2.0**64 + 0.5) * blocks))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "block").agg(F.sum("size").alias("sent")).select(
        F.col("source").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("inside", F.sum("size").over(inside))
    offsets, sources = stored(offsets), sources.withColumnRenamed("source", "name")
    rows = rows.join(broadcast_if_small(offsets), rows["source"].eqNullSafe(offsets["of"]) & (rows["block"] == offsets["at"]))
    rows = rows.join(broadcast_if_small(sources), rows["source"].eqNullSafe(sources["name"]))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("offset") + F.col("inside")).alias("sent"))


def finish_time(turn: int = 0) -> Column:
    """Virtual time at which a row of :func:`queue` is sent in pass ``turn``."""
    return (F.col("sent") + turn * F.col("source_size")) / F.nullif(F.col("target"), F.lit(0.0))


def cut_time(queued: DataFrame, budget: float, max_passes: int = MAX_PASSES) -> float:
    """The latest finish time up to which all sendings together stay within ``budget`` words."""
    times = queued.select("size", F.explode(F.array(*(finish_time(k) for k in range(max_passes)))).alias("time")).where("time IS NOT NULL")
    # Sources progress together, so the budget is spent about time 1; later times are one step.
    step = F.least(F.floor(F.col("time") * STEPS), F.lit(2 * STEPS)).alias("step")
    upto = Window.orderBy("step")
    steps = times.groupBy(step).agg(F.sum("size").alias("size")).withColumn("total", F.sum("size").over(upto))
    over = steps.where(F.col("total") > budget).orderBy("step").first()
    if over is None:
        return float("inf")
    left = budget - (over["total"] - over["size"])
    exact = times.where(step == over["step"]).groupBy("time").agg(F.sum("size").alias("size"))
    last = exact.withColumn("total", F.sum("size").over(Window.orderBy("time"))).where(F.col("total") <= left).agg(F.max("time")).first()[0]
    return last if last is not None else over["step"] / STEPS * (1 - 1e-12)


def mix(docs: DataFrame, weights: tuple[float, ...], text: str = "text", source: str = "source", share: float = SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Size, target and words taken for every row of ``docs``.

    Returns ``doc_id, source, size, source_size, target, taken, time``; ``time`` is
    the finish time of the first pass.  A null source is a source of its own, and
    texts without words are never taken.  The order depends on ``doc_id`` alone, so
    reruns agree; rows that share a ``doc_id`` queue behind each other.
    """
    sizes = stored(docs.select("doc_id", F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    sources = cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = stored(targets(sources, share, max_passes))
    queued = stored(queue(sizes, sources))
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    cut = F.lit(cut_time(queued, budget, max_passes))
    passes = sum((F.coalesce(finish_time(k) <= cut, F.lit(False)).cast("long") for k in range(max_passes)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * passes).alias("taken"), finish_time().alias("time"))


def mixed(docs: DataFrame, weights: tuple[float, ...], text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix in the order of their finish times, range-sorted over the cluster.

    Adds ``copies``, how often the document is read, and ``mix_time``; existing
    columns of these names are replaced.  Rows that share a ``doc_id`` are read as
    often as the first of them.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("copies", "mix_time")))
    key = free_name(docs, "mix_id")
    taken = mix(docs, weights, text, source).where("taken > 0").groupBy(F.col("doc_id").alias(key)).agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"), F.min("time").alias("mix_time")
    )
    chosen = docs.join(broadcast_if_small(stored(taken)), docs["doc_id"].eqNullSafe(F.col(key)))
    return chosen.drop(key).sort("mix_time", "doc_id")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the production mix takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, (3, 1, 2)).select("doc_id", "size", "source_size", "target", "taken")
