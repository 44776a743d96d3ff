"""Removal of repeated passages, however they are cut, with suffix arrays.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  The work is done in three steps, each spread over the cluster:

1. Each string of ``LENGTH`` bytes is marked by the smallest hash among its short
   substrings (its anchor).  Equal strings have equal anchors, and neighbouring strings mostly share
   one, so there are few.  Anchors that two documents have are kept.
2. The text around each kept anchor goes to the shard of that anchor.  Equal strings
   thus meet in one shard.  There a suffix array and its common prefixes show which
   strings occur in a smaller document.
3. The places found are gathered per document and cut from its text.

Copies of one passage inside a batch of documents are settled on the spot, so a shard
receives each distinct passage at most once per batch.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.arrays import ArrayStore, dealt, found, unpacked
from triplake.llm.common import broadcast_if_small, stored
from triplake.llm.suffixes import byte_words, common_prefixes, suffix_array
from triplake.session import fresh_dir, ship_package

LENGTH = 50
ANCHOR = 20
#: Text handled at once by a task, and text per shard of anchors and of passages.
BATCH_BYTES = 4 << 20
ANCHOR_SHARD_BYTES = 24 << 20
PASSAGE_SHARD_BYTES = 2 << 20
#: Rows without an id count as the last document.
NO_ID = np.iinfo(np.int64).max
U = np.uint64
#: Text bytes moved up by one, which leaves zero free to end a passage; UTF-8 never has 0xFF.
UP = bytes((b + 1) % 256 for b in range(256))


def text_batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list, bytes, np.ndarray]]:
    """Ids and versions of documents, their bytes one after another, and where each ends."""
    ids, versions, texts, size = [], [], [], 0
    for frame in frames:
        for doc_id, version, text in zip(frame["doc_id"], frame["version"], frame["text"]):
            raw = (text or "").encode("utf-8", "surrogatepass")
            if len(raw) < LENGTH:
                continue
            ids.append(doc_id)
            versions.append(version)
            texts.append(raw)
            size += len(raw)
            if size >= BATCH_BYTES:
                yield ids, versions, b"".join(texts), np.cumsum([len(x) for x in texts])
                ids, versions, texts, size = [], [], [], 0
    if ids:
        yield ids, versions, b"".join(texts), np.cumsum([len(x) for x in texts])


def anchor_runs(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: the anchor, document, first start and last start."""
    words = byte_words(text)
    n = len(text) - ANCHOR + 1
    least = words[:n] * U(0x9E3779B97F4A7C15)
    least ^= (words[8 : n + 8] + (least >> U(31))) * U(0xC2B2AE3D27D4EB4F)
    least ^= (words[12 : n + 12] + (least >> U(29))) * U(0x165667B19E3779F9)
    least ^= least >> U(32)
    # The smallest of ``width`` neighbours, from that of ever more of them.
    width, have = LENGTH - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    starts = np.r_[0, ends[:-1]]
    change = np.r_[True, least[1:] != least[:-1]]
    change[starts] = True
    first = np.flatnonzero(change)
    last = np.r_[first[1:], len(least)] - 1
    doc = np.searchsorted(ends, first, side="right")
    last = np.minimum(last, ends[doc] - LENGTH)
    whole = first <= last
    return least[first[whole]], doc[whole], first[whole], last[whole]


def shared_anchors(texts: DataFrame, shards: int, store: ArrayStore) -> dict[int, str]:
    """Names of the stored arrays, by shard, of anchors that more than one document has."""

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, text, ends in text_batches(frames):
            hashes, doc, _, _ = anchor_runs(text, ends)
            if not len(hashes):
                continue
            order = np.argsort(hashes)
            hashes, doc = hashes[order], doc[order]
            starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            # Anchors that come twice are shared.
            sent = np.r_[hashes[starts], hashes[starts][several]]
            yield pd.DataFrame([(s, h.tobytes()) for s, (h,) in dealt(sent % U(shards), sent)], columns=["shard", "anchors"])

    def keep(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.sort(unpacked(rows["anchors"], U))
        return pd.DataFrame({"shard": [key[0]], "name": [store.write(np.unique(hashes[1:][hashes[1:] == hashes[:-1]]))]})

    kept = texts.mapInPandas(anchors, "shard long, anchors binary").groupBy("shard").applyInPandas(keep, "shard long, name string")
    return {r["shard"]: r["name"] for r in stored(kept).collect()}


#: A stretch of a text, as packed arrays of these types.
PLACES = {"doc": np.int64, "version": np.int32, "start": np.int32, "size": np.int32}


def packed(columns: list[np.ndarray]) -> dict[str, bytes]:
    return {name: c.astype(kind).tobytes() for (name, kind), c in zip(PLACES.items(), columns)}


def places_of(rows: pd.DataFrame) -> list[np.ndarray]:
    return [unpacked(rows[name], kind).astype(np.int64) for name, kind in PLACES.items()]


def packed_places(doc: np.ndarray, version: np.ndarray, start: np.ndarray, size: np.ndarray, groups: int) -> list[dict]:
    """Covered places by group of documents."""
    return [{"part": g, **packed(columns)} for g, columns in dealt(doc % groups, doc, version, start, size)]


def covered(passages: list[bytes], docs: np.ndarray) -> list[tuple[int, int, int]]:
    """``(passage, start, size)`` of what also starts in a passage of a smaller document.

    The passages differ from each other and are text moved :data:`UP`.
    """
    text = b"\0".join(passages) + b"\0"
    lengths = np.array([len(p) + 1 for p in passages])
    owner = np.repeat(np.arange(len(passages)), lengths)
    order = suffix_array(text, LENGTH)
    agree = common_prefixes(text, order, LENGTH)
    # Suffixes that share LENGTH bytes stand side by side; the first of them does not agree with the one before.
    groups = np.flatnonzero(~agree[order])
    doc = docs[owner[order]]
    smallest = np.repeat(np.minimum.reduceat(doc, groups), np.diff(np.r_[groups, len(order)]))
    # Strings that run over the end of their passage say nothing.
    inside = np.arange(len(text)) + LENGTH < np.cumsum(lengths)[owner]
    hits = np.sort(order[(doc > smallest) & inside[order]])
    if not len(hits):
        return []
    cuts = np.flatnonzero(np.r_[True, (hits[1:] != hits[:-1] + 1) | (owner[hits[1:]] != owner[hits[:-1]])])
    first, last = hits[cuts], hits[np.r_[cuts[1:], len(hits)] - 1]
    begin = (np.cumsum(lengths) - lengths)[owner[first]]
    return list(zip(owner[first].tolist(), (first - begin).tolist(), (last - first + LENGTH).tolist()))


def repeated_places(docs: DataFrame) -> DataFrame:
    """``(doc, version, starts, ends)`` of the repeated runs in ``doc_id, version, text``.

    Rows that share a ``doc_id`` are one document with several texts, told apart by
    ``version``; none of them makes another's text repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    anchor_shards, shards, groups = 1 + size // ANCHOR_SHARD_BYTES, 1 + size // PASSAGE_SHARD_BYTES, 1 + size // (8 * ANCHOR_SHARD_BYTES)
    store = ArrayStore(fresh_dir(spark, "anchors"))
    names = shared_anchors(docs, anchor_shards, store)

    def passages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, versions, text, ends in text_batches(frames):
            ids = np.array([NO_ID if pd.isna(i) else int(i) for i in ids], np.int64)
            versions = np.array(versions, np.int64)
            hashes, doc, first, last = anchor_runs(text, ends)
            shared = np.zeros(len(hashes), bool)
            for shard, (at, asked) in dealt(hashes % U(anchor_shards), np.arange(len(hashes)), hashes):
                order = np.argsort(asked)
                keys = store.read(names[shard], "Q")[0]
                shared[at[order]] = found(keys, asked[order], np.ones(len(keys), bool))[0]
            hashes, doc, first, last = (x[shared] for x in (hashes, doc, first, last))
            if not len(hashes):
                continue
            start, size = first - np.r_[0, ends[:-1]][doc], last - first + LENGTH
            pieces = [text[a:b] for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
            smallest: dict[bytes, int] = {}
            for piece, i in zip(pieces, ids[doc].tolist()):
                if i < smallest.get(piece, NO_ID + 1):
                    smallest[piece] = i
            copy = ids[doc] > np.fromiter(map(smallest.__getitem__, pieces), np.int64, len(pieces))
            rows = [{"shard": None, **r} for r in packed_places(ids[doc[copy]], versions[doc[copy]], start[copy], size[copy], groups)]
            sent = np.flatnonzero(~copy)
            for shard, (at,) in dealt(hashes[sent] % U(shards), sent):
                joined = zlib.compress(b"".join(pieces[k] for k in at), 1)
                rows.append({"shard": shard, "text": joined, **packed([ids[doc[at]], versions[doc[at]], start[at], size[at]])})
            yield pd.DataFrame(rows, columns=["shard", "part", "text", *PLACES]).astype(object).where(lambda x: x.notna(), None)

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        doc, version, start, size = places_of(rows)
        text, ends = b"".join(map(zlib.decompress, rows["text"])).translate(UP), np.cumsum(size)
        pieces = [text[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]
        numbers: dict[bytes, int] = {}
        which = np.fromiter((numbers.setdefault(p, len(numbers)) for p in pieces), np.int64, len(pieces))
        smallest = np.full(len(numbers), NO_ID)
        np.minimum.at(smallest, which, doc)
        copy = doc > smallest[which]
        out = [(doc[copy], version[copy], start[copy], size[copy])]
        found_in = pd.DataFrame(covered(list(numbers), smallest), columns=["which", "from", "size"])
        own = pd.DataFrame({"which": which, "doc": doc, "version": version, "start": start})[~copy].merge(found_in, on="which")
        out.append((own["doc"].to_numpy(), own["version"].to_numpy(), (own["start"] + own["from"]).to_numpy(), own["size"].to_numpy()))
        return pd.DataFrame(packed_places(*(np.concatenate(c).astype(np.int64) for c in zip(*out)), groups), columns=["part", *PLACES])

    def gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        doc, version, start, size = places_of(rows)
        order = np.lexsort((start, version, doc))
        doc, version, start, end = doc[order], version[order], start[order], (start + size)[order]
        texts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])])
        result = []
        for a, b in zip(texts, np.r_[texts[1:], len(doc)]):
            reach = np.maximum.accumulate(end[a:b])
            new = np.flatnonzero(np.r_[True, start[a + 1 : b] > reach[:-1]])
            result.append((doc[a], version[a], start[a:b][new], reach[np.r_[new[1:], b - a] - 1]))
        return pd.DataFrame(result, columns=["doc", "version", "starts", "ends"])

    places = "part long, doc binary, version binary, start binary, size binary"
    sent = stored(docs.mapInPandas(passages, f"shard long, text binary, {places}"))
    settled = sent.where("shard IS NOT NULL").groupBy("shard").applyInPandas(settle, places)
    every = settled.unionByName(sent.where("shard IS NULL").select("part", *PLACES))
    return stored(every.groupBy("part").applyInPandas(gather, "doc long, version long, starts array<long>, ends array<long>"))


def without_repeats(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs``.

    ``kept`` has the bytes that are left, or null if not asked for; a cut may fall inside a
    character.  Null texts are empty.  Rows without a ``doc_id`` come after all others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).cast("long").alias("version"), F.col(text).alias("text"))
    places = repeated_places(texts)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                raw = (r.text or "").encode("utf-8", "surrogatepass")
                starts, ends = ([], []) if r.starts is None else (r.starts.tolist(), r.ends.tolist())
                kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)]))
                rows.append((r.doc_id, len(raw), len(raw) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield out.assign(doc_id=frame["doc_id"].astype("Int64").array)

    same = (F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("doc")) & (texts["version"] == places["version"])
    joined = texts.join(broadcast_if_small(places), same, "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to documents with smaller ids."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_text=False).drop("kept")
