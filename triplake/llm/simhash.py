"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits, each set if most of the text's word shingles
have it set in their hash.  Texts that differ little have fingerprints that differ
in few bits.  To find all pairs within ``max_bits`` without comparing everything,
fingerprints are cut into segments: if two differ in at most ``max_bits`` bits, some
segment differs in at most ``max_bits // segments``.  Each segment's value and its
small Hamming ball are looked up in a table of all segments, and the whole
distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import broadcast_if_small, drop_ids, stored
from triplake.llm.components import components, scramble
from triplake.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
#: Shingle hashes whose bits are counted at once; bounds a worker's memory for very long texts.
COUNTED_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased.  Shingles are hashed with XXH64, seed 42; repeated ones
    count each time; a text shorter than one shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    pairs = list(zip(starts.tolist(), last))
    for at in range(0, len(pairs), COUNTED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs[at : at + COUNTED_AT_ONCE]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(pairs), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [fingerprint(t, shingle_words) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "fingerprint": np.array(found, np.int64)})

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInPandas(batches, "doc_id long, fingerprint long")


def ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]


def segment_keys(fp: Column, segments: int, radius: int) -> Column:
    """For each segment, the values within ``radius`` bits of its own, tagged with the segment."""
    keys, low = [], 0
    for s in range(segments):
        bits = (64 - low) // (segments - s)
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << bits) - 1)).bitwiseOR(F.lit(s << 56))
        keys += [value.bitwiseXOR(F.lit(mask)) for mask in ball(bits, radius)]
        low += bits
    return F.array(*keys)


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    table = prints.select(F.col("fingerprint").alias("a"), F.explode(segment_keys(F.col("fingerprint"), segments, 0)).alias("key"))
    probes = prints.select(
        F.col("fingerprint").alias("b"), F.explode(segment_keys(F.col("fingerprint"), segments, max_bits // segments)).alias("probe")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table.hint("shuffle_hash"), (F.col("key") == F.col("probe")) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    Equal fingerprints are one node of the graph, so thousands of copies add no
    links.  Null and wordless texts have fingerprint 0 and are linked like others;
    rows with a null ``doc_id`` are linked but never name a component unless it has
    no other rows.
    """
    prints = stored(fingerprints(docs, text, shingle_words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(classes, max_bits, segments))
    # components() names nodes by their scrambled ids.
    named = classes.withColumn("node", scramble(F.col("fingerprint"))).join(roots, "node")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = named.join(smallest, "root").select(F.col("fingerprint").alias("linked"), "component_id")
    known = classes.join(linked, classes["fingerprint"] == linked["linked"], "left").select(
        F.col("fingerprint").alias("class"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    known = stored(known)
    return prints.join(broadcast_if_small(known), prints["fingerprint"] == known["class"]).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each group of near-duplicates.

    Rows that share a ``doc_id`` are one document.  Rows without a ``doc_id`` stay.
    """
    found = near_duplicates(docs, text)
    return drop_ids(docs, found.where("doc_id != component_id").select("doc_id").distinct())


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
