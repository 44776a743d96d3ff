"""Whitening of embeddings by an exact covariance.

Entries become whole numbers (steps of 1/256).  Each dimension is cut into bit planes, and
each plane is packed across rows into 64-bit words.  The product sum of two dimensions
is then a weighted sum of population counts of ANDed words, which is exact at any size
and does not depend on how rows are dealt to tasks.  The covariance is centred in whole
numbers as well and becomes floating point only for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import stored
from triplake.session import ship_package

STEPS = 256
COMPONENTS = 4
#: Sums are sent between tasks in pieces of so many bits, so that adding them up never overflows.
PIECE_BITS = 32
#: Directions with a smaller share of the largest variance hold nothing but rounding.
LEAST_VARIANCE = 1e-12


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", steps: int = STEPS) -> DataFrame:
    """``(key, x)`` with each vector in whole steps, stored.

    Rows whose vector is null or has a null or non-finite entry are left out.  Vectors
    shorter than the longest are filled up with 0.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = rows.where(F.col(vector).isNotNull() & finite)
    width = kept.agg(F.max(F.size(vector))).first()[0] or 0
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    filled = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    return stored(kept.select(F.col(key).cast("long").alias(key), filled.alias("x")))


def bit_planes(x: np.ndarray, low: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The bits of ``x - low``, one row of 64-bit words per dimension and bit, and last a row of ones."""
    shifted = (x.astype(np.uint64) - low.astype(np.uint64)).T
    planes = [(shifted[k] >> np.uint64(b)) & np.uint64(1) for k, n in enumerate(bits) for b in range(n)]
    packed = np.packbits(np.array([*planes, np.ones(len(x), np.uint64)]).astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def plane_products(planes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each plane and dimension, the sum of the dimension's values over the rows where the plane has a 1."""
    kind = object if bits.max() > 40 else np.int64
    weight = np.array([1 << b for n in bits for b in range(n)], kind)
    starts = np.r_[0, np.cumsum(bits)[:-1]]
    common = lambda plane: np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
    return np.array([np.add.reduceat(common(plane).astype(kind) * weight, starts) for plane in planes])


@dataclass
class Scatter:
    """Count, sums and product sums of shifted whole vectors, as Python integers."""

    n: int
    low: list[int]
    bits: list[int]
    sums: np.ndarray
    products: np.ndarray

    def totals(self) -> list[int]:
        """Sum of each dimension, not shifted."""
        return [int(s) + self.n * low for s, low in zip(self.sums, self.low)]

    def covariance(self) -> np.ndarray:
        """Exact up to the last rounding, as a shift changes no covariance."""
        centred = self.n * self.products - np.outer(self.sums, self.sums)
        return np.array([[value / (self.n * self.n) for value in row] for row in centred.tolist()], float)


def scatter(vectors: DataFrame) -> Scatter | None:
    """The :class:`Scatter` of the column ``x``, or none without rows or dimensions.

    The driver receives one number per pair of dimensions, however many rows there are.
    """
    ends = vectors.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.min("v"), F.max("v")).orderBy("at").collect()
    if not ends:
        return None
    low = np.array([r[1] for r in ends], np.int64)
    # One more dimension that is always 1 gives the sums and the count.
    bits = np.array([*(max(1, (r[2] - r[1]).bit_length()) for r in ends), 1])

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                total = total + plane_products(bit_planes(np.stack(frame["x"]), low, bits[:-1]), bits).astype(object)
        if isinstance(total, int):
            return
        weight = np.array([1 << b for n in bits for b in range(n)], object)
        sums = np.add.reduceat(total * weight[:, None], np.r_[0, np.cumsum(bits)[:-1]], axis=0)
        pieces = [
            (i, j, place, int(value >> (PIECE_BITS * place)) & ((1 << PIECE_BITS) - 1))
            for (i, j), value in np.ndenumerate(sums) if i <= j
            for place in range(-(-int(value).bit_length() // PIECE_BITS))
        ]
        yield pd.DataFrame(pieces, columns=["i", "j", "place", "piece"])

    ship_package(vectors.sparkSession)
    pieces = vectors.select("x").mapInPandas(batches, "i int, j int, place int, piece long")
    products = np.zeros((len(bits), len(bits)), object)
    for i, j, place, piece in pieces.groupBy("i", "j", "place").agg(F.sum("piece")).collect():
        products[i, j] += piece << (PIECE_BITS * place)
        products[j, i] = products[i, j]
    return Scatter(int(products[-1, -1]), low.tolist(), bits[:-1].tolist(), products[-1, :-1], products[:-1, :-1])


@dataclass
class Whitening:
    """A linear map to uncorrelated components of variance 1, numbered by falling variance."""

    mean: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.axes


def fit(found: Scatter, components: int = COMPONENTS) -> Whitening:
    """The first ``components`` directions of largest variance; those without any variance are left out."""
    covariance = found.covariance()
    variance, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > max(0.0, LEAST_VARIANCE * variance[-1])]
    mean = np.array([total / found.n for total in found.totals()], float)
    return Whitening(mean, axes[:, order] / np.sqrt(variance[order]), variance[order] / np.trace(covariance))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    size = whitening.axes.shape[1]

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                white = np.c_[whitening.apply(np.stack(frame["x"])), np.ones(len(frame))]
                yield pd.DataFrame([(i, j, v) for (i, j), v in np.ndenumerate(white.T @ white)], columns=["i", "j", "v"])

    if not size:
        return 0.0
    sums = np.zeros((size + 1, size + 1))
    for i, j, v in vectors.select("x").mapInPandas(batches, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        sums[i, j] = v
    means = sums[-1, :-1] / sums[-1, -1]
    return float(np.abs(sums[:-1, :-1] / sums[-1, -1] - np.outer(means, means) - np.eye(size)).max())


def deviations(x: np.ndarray, n: int, totals: list[int]) -> list[int | None]:
    """``sum((n * x - total) ** 2)`` per row in whole numbers; none where it exceeds 64 bits."""
    widest = int(np.abs(x.astype(float)).max(initial=1))
    room = widest * max(widest, *(abs(t) for t in totals)) * len(totals) < 1 << 61
    x, sums = (x, np.array(totals, np.int64)) if room else (x.astype(object), np.array(totals, object))
    squares, products, rest = (x * x).sum(axis=1), x @ sums, sum(t * t for t in totals)
    exact = (n * n * a - 2 * n * b + rest for a, b in zip(squares.tolist(), products.tolist()))
    return [value if value < 1 << 63 else None for value in exact]


def whitened(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's first whitened components, one row for each.

    The map is fitted on every different vector once.  Returns ``key, component, n,
    deviation, whitened, explained, identity_error``: the number of different vectors, the
    squared distance of the vector from their mean in whole numbers (null beyond 64 bits),
    the component's value, its share of all variance, and how far the whitened
    covariance is from the identity.  Vectors that are all equal have no components.
    """
    vectors = whole_vectors(rows, key, vector)
    different = stored(vectors.select("x").distinct())
    schema = f"`{key}` long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = scatter(different)
    if found is None:
        return rows.sparkSession.createDataFrame([], schema)
    whitening = fit(found, components)
    error, totals, n, size = identity_error(different, whitening), found.totals(), found.n, whitening.axes.shape[1]

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame) and size:
                x = np.stack(frame["x"])
                deviation = pd.array(deviations(x, n, totals), "Int64")
                yield pd.DataFrame({
                    key: frame[key].astype("Int64").repeat(size), "component": np.tile(np.arange(1, size + 1), len(x)), "n": n,
                    "deviation": deviation.repeat(size), "whitened": whitening.apply(x).ravel(),
                    "explained": np.tile(whitening.explained, len(x)), "identity_error": error,
                })

    return vectors.mapInPandas(batches, schema)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
