"""Perplexity of documents under an interpolated modified Kneser-Ney bigram model.

Words and word pairs are counted in Spark.  Words are 64-bit hashes, and counts travel as
packed arrays, summed per batch of documents before the shuffle.  Pairs are dealt to
shards by their first word; pairs that begin with one of the few very common words are
dealt by the whole pair, so no shard holds all of them.  Each shard is stored as
sorted arrays of hashes and counts.  Workers map these files into memory and look
up the pairs of a batch in sorted order, so the model may be larger than their memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.arrays import ArrayStore, dealt, found, grouped, unpacked
from triplake.llm.common import stored
from triplake.session import fresh_dir, ship_package

#: Text bytes counted per shard; the number of shards grows with the text.
SHARD_BYTES = 24 << 20
#: Tokens of a batch of documents counted at once: larger batches send fewer pairs.
BATCH_TOKENS = 1 << 21
#: Tokens scored at once: a look-up holds some twenty numbers for each.
SCORED_TOKENS = 1 << 19
#: A word is common if this many of its kind would fill a shard; there are at most ``COMMON * shards``.
COMMON = 8
#: What counting a shard of pairs returns: one row about the shard, and for each shard of words the pairs per word.
PAIR_COLUMNS = {
    "shard": "long", "words": "binary", "n": "binary", "made_by": "long", "name": "string",
    "counts": "array<long>", "types": "long", "common": "binary", "context": "binary",
}
U = np.uint64
#: No word has white space, so these stand for no word.
START, END = (U(xxhash.xxh64_intdigest(b)) for b in (b"\t", b"\n"))


class WordIds(dict):
    """Hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def token_batches(frames: Iterator[pd.DataFrame], batch_tokens: int = BATCH_TOKENS) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of documents, their tokens one after another, and where each document ends.

    A-Z are lower-cased, and each text ends with one more token.
    """
    ids, parts, size, known = [], [], 0, WordIds()

    def batch():
        return ids, np.concatenate(parts), np.cumsum([len(p) for p in parts])

    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            tokens = np.empty(len(words) + 1, U)
            tokens[:-1] = np.fromiter(map(known.__getitem__, words), U, len(words))
            tokens[-1] = END
            ids.append(doc_id)
            parts.append(tokens)
            size += len(tokens)
            if size >= batch_tokens:
                yield batch()
                ids, parts, size, known = [], [], 0, WordIds()
    if ids:
        yield batch()


def previous(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The token before each one; the first of a document follows a start."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[0] = START
    before[ends[:-1]] = START
    return before


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for a pair of words."""
    mixed = (first ^ (first >> U(29))) * U(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> U(32))) * U(0xD6E8FEB86659FD93)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(counts, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.1, 0.15], [0, 0.95, 1.9, 2.85])


@dataclass
class BigramModel:
    """Where the sorted arrays lie, and the few numbers that concern all of them."""

    store: ArrayStore
    shards: int
    words: dict[int, str]
    pairs: dict[int, str]
    common: np.ndarray
    common_context: np.ndarray
    tokens: int
    vocabulary: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float

    def pair_shard(self, first: np.ndarray, key: np.ndarray) -> np.ndarray:
        return pair_shards(first, key, self.common, self.shards)

    def look_up(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each token, and its log10 probability after the one before it."""
        count, types = (np.zeros(len(tokens), np.int64) for _ in range(2))
        for shard, (at, asked) in dealt(tokens % U(self.shards), np.arange(len(tokens)), tokens):
            if shard in self.words:
                order = np.argsort(asked)
                count[at[order]], types[at[order]] = found(*self._sorted(self.words[shard], "Qqq", asked[order]))
        keys = pair_key(before, tokens)
        pair, total, weight = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        for shard, (at, asked, first) in dealt(self.pair_shard(before, keys), np.arange(len(tokens)), keys, before):
            if shard in self.pairs:
                table = self.store.read(self.pairs[shard], "QqQqqqq")
                order = np.argsort(asked)
                pair[at[order]] = found(table[0], asked[order], table[1])[0]
                order = np.argsort(first)
                total[at[order]], *ones = found(table[2], first[order], *table[3:])
                weight[at[order]] = sum(d * n for d, n in zip(self.pair_discounts[1:], ones))
        if len(self.common):
            context = self.common_context
            place = np.minimum(np.searchsorted(self.common, before), len(self.common) - 1)
            hot = self.common[place] == before
            total[hot] = context[place[hot], 0]
            weight[hot] = context[place[hot], 1:] @ self.pair_discounts[1:]
        words = (types - self.word_discounts[np.minimum(types, 3)]) / max(1, self.pair_types) + self.spare / (self.vocabulary + 1)
        seen = np.maximum(total, 1)
        left = np.where(total > 0, weight / seen, 1.0)
        return count, np.log10((pair - self.pair_discounts[np.minimum(pair, 3)]) / seen + left * words)

    def _sorted(self, name: str, kinds: str, asked: np.ndarray) -> tuple:
        keys, *values = self.store.read(name, kinds)
        return keys, asked, *values


def pair_shards(first: np.ndarray, key: np.ndarray, common: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each pair: that of its first word, or of the pair if that word is common."""
    if not len(common):
        return first % U(shards)
    place = np.minimum(np.searchsorted(common, first), len(common) - 1)
    return np.where(common[place] == first, key, first) % U(shards)


def count_of_counts(values: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5].tolist()


def train(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> BigramModel:
    """Count all words and pairs of ``doc_id, text``; null texts are empty texts."""
    spark = docs.sparkSession
    ship_package(spark)
    shards = 1 + int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    store = ArrayStore(fresh_dir(spark, "bigrams"))

    def words_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens, _ in token_batches(frames):
            words, n = grouped(tokens, np.ones(len(tokens), np.int64))
            rows = [(s, w.tobytes(), c.astype(np.int64).tobytes()) for s, (w, c) in dealt(words % U(shards), words, n)]
            yield pd.DataFrame(rows, columns=["shard", "words", "n"])

    def add_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, n = grouped(unpacked(rows["words"], U), unpacked(rows["n"], np.int64))
        top = np.argsort(n)[::-1][: COMMON * shards]
        return pd.DataFrame({"shard": [key[0]], "words": [words.tobytes()], "n": [n.tobytes()], "tokens": [int(n.sum())], "types": [len(n)], "top": [words[top].tobytes()], "top_n": [n[top].tolist()]})

    counted = stored(
        docs.mapInPandas(words_of, "shard long, words binary, n binary").groupBy("shard")
        .applyInPandas(add_words, "shard long, words binary, n binary, tokens long, types long, top binary, top_n array<long>")
    )
    tokens, vocabulary = (int(x or 0) for x in counted.agg(F.sum("tokens"), F.sum("types")).first())
    share = max(1, tokens // (COMMON * shards))
    hot = [(w, n) for r in counted.select("top", "top_n").where(F.get("top_n", F.lit(0)) > share).toLocalIterator() for w, n in zip(np.frombuffer(r["top"], U), r["top_n"]) if n > share]
    common = np.unique(np.array([w for w, _ in hot], U))

    def pairs_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, second, ends in token_batches(frames):
            first = previous(second, ends)
            order = np.lexsort((second, first))
            first, second = first[order], second[order]
            starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
            n = np.diff(np.r_[starts, len(first)]).astype(np.uint32)
            first, second = first[starts], second[starts]
            rows = []
            for s, (a, b, c) in dealt(pair_shards(first, pair_key(first, second), common, shards), first, second, n):
                runs = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
                rows.append((s, a[runs].tobytes(), np.diff(np.r_[runs, len(a)]).astype(np.uint32).tobytes(), b.tobytes(), c.tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "first", "runs", "second", "n"])

    def add_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = np.repeat(unpacked(rows["first"], U), unpacked(rows["runs"], np.uint32))
        second, n = unpacked(rows["second"], U), unpacked(rows["n"], np.uint32).astype(np.int64)
        del rows
        order = np.argsort(keys := pair_key(first, second))
        keys, first, second, n = keys[order], first[order], second[order], n[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys, first, second, n = keys[starts], first[starts], second[starts], np.add.reduceat(n, starts)
        context = grouped(first, n, *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64))
        name = store.write(keys, n, *context)
        place = np.isin(context[0], common)
        words, types = grouped(second, np.ones(len(second), np.int64))
        base = {"made_by": int(key[0]), "name": name, "counts": count_of_counts(n), "types": len(n)}
        base |= {"common": context[0][place].tobytes(), "context": np.stack([c[place] for c in context[1:]], 1).astype(np.int64).tobytes()}
        parts = [{"shard": s, "words": w.tobytes(), "n": t.tobytes()} for s, (w, t) in dealt(words % U(shards), words, types)]
        return pd.DataFrame([{"shard": -1, **base}, *parts], columns=list(PAIR_COLUMNS)).astype(object).where(lambda x: x.notna(), None)

    schema = ", ".join(f"{name} {kind}" for name, kind in PAIR_COLUMNS.items())
    paired = stored(docs.mapInPandas(pairs_of, "shard long, first binary, runs binary, second binary, n binary").groupBy("shard").applyInPandas(add_pairs, schema))

    def add_types(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        words, n = unpacked(left["words"], U), unpacked(left["n"], np.int64)
        types = found(*(lambda w, t: (w, words, t))(*grouped(unpacked(right["words"], U), unpacked(right["n"], np.int64))))[0]
        return pd.DataFrame({"shard": [key[0]], "name": [store.write(words, n, types)], "counts": [count_of_counts(types)], "more": [int((types > 2).sum())]})

    typed = stored(
        counted.select("shard", "words", "n").groupBy("shard")
        .cogroup(paired.where("shard >= 0").select("shard", "words", "n").groupBy("shard"))
        .applyInPandas(add_types, "shard long, name string, counts array<long>, more long")
    )
    shard_rows = paired.where("shard < 0").select("made_by", "name", "counts", "types", "common", "context").collect()
    word_rows = typed.collect()
    sums = np.zeros((len(common), 4), np.int64)
    for r in shard_rows:
        np.add.at(sums, np.searchsorted(common, np.frombuffer(r["common"], U)), np.frombuffer(r["context"], np.int64).reshape(-1, 4))
    word_counts = np.sum([r["counts"] for r in word_rows], 0) if word_rows else np.zeros(4)
    word_discounts = discounts(word_counts)
    pair_types = sum(r["types"] for r in shard_rows)
    kept_back = word_discounts[1] * word_counts[0] + word_discounts[2] * word_counts[1] + word_discounts[3] * sum(r["more"] for r in word_rows)
    return BigramModel(
        store, shards, {r["shard"]: r["name"] for r in word_rows}, {r["made_by"]: r["name"] for r in shard_rows}, common, sums, tokens, vocabulary, pair_types,
        discounts(np.sum([r["counts"] for r in shard_rows], 0) if shard_rows else np.zeros(4)), word_discounts, kept_back / pair_types if pair_types else 1.0,
    )


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Tokens, known tokens and log10 probabilities of every row of ``doc_id, text``.

    ``base_score`` is that of single words with one added to each count.  An
    empty text is scored for its end alone.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, tokens, ends in token_batches(frames, SCORED_TOKENS):
            count, value = model.look_up(tokens, previous(tokens, ends))
            starts = np.r_[0, ends[:-1]]
            base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
            yield pd.DataFrame({
                "doc_id": pd.array(ids, "Int64"), "n_tokens": ends - starts, "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(value, starts),
            })

    ship_package(docs.sparkSession)
    return docs.mapInPandas(batches, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, by checksum, that the model never reads."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document under a model of those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    known = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", known, "base_score", "score")
