"""Search for benchmark passages in training documents with spaced seeds.

A spaced seed hashes some words of a window and ignores the others, so a passage is
found although single words were replaced.  Seeds of the training documents are
joined with those of the benchmark.  Around each hit the two texts are laid on top
of each other and compared word by word: a hit counts if a stretch of ``OVERLAP``
words (all of a shorter item) agrees in at least ``AGREE`` of its places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import broadcast_if_small, drop_ids, let, stored

#: Places of a window that each seed looks at.  Wherever words are replaced in a passage of 15
#: words or more that still agrees in ``AGREE`` of its places, one of these seeds stays whole.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 1, 3, 5, 6, 9), (0, 2, 3, 4, 8, 10), (0, 6, 8, 9, 10, 11))
#: Items with fewer words have seeds as long as themselves.
SHORTEST = min(max(mask) for mask in MASKS) + 1
OVERLAP = 20
AGREE = 0.8


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def short_masks(size: int, agree: float = AGREE) -> tuple[tuple[int, ...], ...]:
    """Places that the seeds of an item of fewer than :data:`SHORTEST` words look at: all, or all but one if one may be replaced."""
    places = tuple(range(size))
    return tuple(places[:k] + places[k + 1 :] for k in places) if agree * size <= size - 1 else (places,)


def seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """One row per seed of the column ``tokens``, with ``seed`` and its place ``at``; other columns stay."""
    span = min(max(m) for m in masks) + 1
    placed = rows.where(F.size("tokens") >= span).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("tokens") - span)))
    # Words past the end are null, which xxhash64 skips; both sides must then end alike.
    hashed = [F.xxhash64(F.lit(k), *(F.get("tokens", F.col("at") + i) for i in mask)) for k, mask in enumerate(masks)]
    return placed.withColumn("seed", F.explode(F.array(*hashed)))


def best_stretch(same: Column, length: Column) -> Column:
    """Most agreeing places in any stretch of ``length`` neighbours of a 0/1 array."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    starts = F.sequence(F.lit(1), F.size(same) - length + 1)
    return F.array_max(F.transform(starts, lambda s: total(F.slice(same, s, length))))


def overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", overlap: int = OVERLAP, agree: float = AGREE) -> DataFrame:
    """``(doc_id, item_id, agreeing, compared)`` for each document that holds a passage of an item.

    Items without words match nothing.  Rows that share a ``doc_id`` are one document; a null
    ``doc_id`` or ``item_id`` is reported as such.
    """
    items = stored(benchmark.select("item_id", normal_words(F.col("text")).alias("tokens")))
    texts = docs.select("doc_id", normal_words(F.col(text)).alias("tokens"))
    lengths = items.select(F.size("tokens").alias("n")).where(F.col("n").between(1, SHORTEST - 1)).distinct().collect()
    kinds = [(items, MASKS), *((items.where(F.size("tokens") == n), short_masks(n, agree)) for (n,) in sorted(lengths))]
    table = reduce(DataFrame.unionByName, (seeds(rows, masks) for rows, masks in kinds))
    table = stored(table.select("item_id", F.col("tokens").alias("item"), F.col("at").alias("item_at"), F.col("seed").alias("item_seed")).distinct())
    known = broadcast_if_small(stored(table.select("item_seed").distinct()))
    hits = reduce(DataFrame.unionByName, (seeds(texts, masks).join(known, F.col("seed") == F.col("item_seed"), "left_semi") for _, masks in kinds))
    # The document's words around the hit, enough to cover any item laid on it.
    reach = table.agg(F.max(F.size("item"))).first()[0] or 0
    first = F.greatest(F.col("at") - reach, F.lit(0))
    hits = hits.select("doc_id", "seed", (F.col("at") - first).alias("at"), F.slice("tokens", first + 1, F.lit(2 * reach)).alias("near"))
    pairs = hits.join(broadcast_if_small(table), F.col("seed") == F.col("item_seed"))
    offset = F.col("at") - F.col("item_at")
    same = F.transform("item", lambda w, i: F.coalesce((F.get("near", offset + i) == w).cast("int"), F.lit(0)))
    length = F.least(F.size("item"), F.lit(overlap))
    judged = pairs.select("doc_id", "item_id", let(same, lambda s: best_stretch(s, length)).alias("agreeing"), length.alias("compared"))
    found = judged.where(F.col("agreeing") >= agree * F.col("compared"))
    return found.groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"), F.max("compared").alias("compared"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage; rows without a ``doc_id`` stay."""
    return drop_ids(docs, overlaps(docs, benchmark, text).select("doc_id").distinct())


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    return overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
