"""A text quality score from a generalised additive model with pairwise interactions.

Each feature of a text is put into a bin, and each feature has a table with one
number per bin; some pairs of features have a table of two dimensions.  The score is
the sum of the numbers looked up.  The tables are learnt by boosting shallow trees on
one feature (or pair) at a time, in turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import stored
from triplake.session import ship_package

FEATURES = (
    "words", "word_length", "line_length", "upper", "digits", "symbols", "exclamations", "pipes",
    "full_stops", "distinct_words", "repeated_next", "distinct_lines",
)
#: Labelled rows the model is fitted on at most; more are sampled evenly by a hash of their id.
MAX_LABELLED = 40_000
BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 50
PAIRS = 6
RATE = 0.1
ACCEPT = 0.3

_UPPER, _DIGIT, _SYMBOL = (np.frombuffer(c, np.uint8) for c in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>"))


def text_features(text: str | None) -> list[float]:
    """The :data:`FEATURES` of a text; all 0 for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars, n = sum(map(len, words)), len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    share = lambda codes: float(counts[codes].sum()) / chars
    return [
        float(np.log1p(n)), chars / n, float(np.log1p(len(raw) / len(lines))), share(_UPPER), share(_DIGIT), share(_SYMBOL),
        share([33]), share([124]), share([46]), len(set(words)) / n, repeated / n, len(set(lines)) / len(lines),
    ]


def features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, features)`` of every row."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "features": [text_features(t) for t in frame["text"]]})

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInPandas(batches, "doc_id long, features array<double>")


@dataclass
class AdditiveModel:
    """Bin edges per feature and one table per feature and chosen pair."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.single):
            total += table[b[k]]
        for (i, j), table in self.pairs.items():
            total += table[b[i], b[j]]
        return 1 / (1 + np.exp(-total))


def best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins, by sums of gradients and curvatures."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    value = lambda a, b: a * a / (b + 1.0)
    gain = value(left_g, left_h) + value(all_g - left_g, all_h - left_h) - value(all_g, all_h)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def tree_step(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The step of a tree with a few leaves over a feature's bins."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*best_cut(g[a:b], h[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    step = np.zeros(len(g))
    for a, b in parts:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return step


def pair_step(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step of a tree that cuts one feature and then each side by the other."""
    best = (0.0, np.zeros(g.shape))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        cut = best_cut(a.sum(1), b.sum(1))[1]
        for at in {cut, len(a) // 2}:
            step, gain = np.zeros(a.shape), 0.0
            for rows in (slice(0, at), slice(at, len(a))):
                ga, ha = a[rows].sum(0), b[rows].sum(0)
                part = tree_step(ga, ha, 2)
                step[rows] = part
                gain += float((part * ga).sum())
            if gain > best[0]:
                best = (gain, step.T if turned else step)
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y``; one class alone gives a constant score."""
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.array([]) for k in range(len(FEATURES))]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(x), model.base)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.single):
            step = RATE * tree_step(*sums(b[k], len(table)))
            table += step
            total += step[b[k]]
    cells = {}
    for i, j in combinations(range(len(FEATURES)), 2):
        shape = (len(model.single[i]), len(model.single[j]))
        cells[i, j] = (b[i] * shape[1] + b[j], shape)
    of_pair = lambda pair: pair_step(*(s.reshape(cells[pair][1]) for s in sums(cells[pair][0], int(np.prod(cells[pair][1])))))
    chosen = sorted(cells, key=lambda pair: -of_pair(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(cells[pair][1]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * of_pair(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair][0]]
    return model


def train(measured: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit on the rows of ``labels`` (``doc_id, label``) that have features; null labels are left out."""
    labels = labels.where("label IS NOT NULL").select(F.col("doc_id").alias("labelled"), "label")
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.where((F.xxhash64("labelled") / 2.0**64 + 0.5) < share)
    rows = measured.join(chosen, F.col("doc_id") == F.col("labelled")).select("features", "label").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["label"].to_numpy(float))


def scores(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)`` of every row of :func:`features`."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame["features"].tolist(), float).reshape(len(frame), len(FEATURES))
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": model.score(x)})

    return measured.mapInPandas(batches, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    measured = stored(features(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = scores(measured, train(measured, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
