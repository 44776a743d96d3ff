"""Whitening against exact sums in plain Python and against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from triplake.llm import whitening

SCHEMA = "label int, vec_id long, embedding array<double>"


def rows(seed: int, n: int = 300, size: int = 6, scale: float = 1.0):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * scale
    return [(1, k, [float(v) for v in x]) for k, x in enumerate(mixed)]


ODD = [(1, 900, None), (1, 901, [1.0, None]), (1, 902, [float("nan"), 1.0]), (1, 903, [float("inf")]), (1, None, [0.5, -0.5]), (None, 905, [])]


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_sums_are_exact(spark, scale):
    data = rows(1, scale=scale) + rows(1, 50, scale=scale) + ODD
    different = whitening.whole_vectors(spark.createDataFrame(data, SCHEMA)).select("x").distinct()
    found = whitening.scatter(different)
    x = {tuple(int(np.floor(c * 256)) for c in [*v, *[0.0] * (6 - len(v))]) for _, i, v in data if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    totals = [sum(v[k] for v in x) for k in range(6)]
    products = [[sum(v[i] * v[j] for v in x) for j in range(6)] for i in range(6)]
    n = len(x)
    assert found.n == n and found.totals() == totals
    want = [[(n * products[i][j] - totals[i] * totals[j]) / n**2 for j in range(6)] for i in range(6)]
    assert found.covariance().tolist() == want


def test_components_match_numpy(spark):
    data = rows(2) + rows(2)[:100] + ODD
    got = whitening.whitened(spark.createDataFrame(data, SCHEMA)).toPandas()
    kept = [(i, np.floor(np.array([*v, *[0.0] * (6 - len(v))]) * 256)) for _, i, v in data if i is None or i < 900 or i == 905]
    fit = np.unique(np.stack([x for _, x in kept]), axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(kept) and set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-9
    for k in range(1, 5):
        part = got[(got["component"] == k) & got["vec_id"].notna()].sort_values("vec_id")
        inputs = sorted((i, tuple(x)) for i, x in kept if i is not None)
        want = (np.array([x for _, x in inputs]) - fit.mean(0)) @ axes[:, -k] / np.sqrt(variance[-k])
        assert min(abs(part["whitened"] - want).max(), abs(part["whitened"] + want).max()) < 1e-9
        assert part["explained"].iloc[0] == pytest.approx(variance[-k] / variance.sum())
        deviation = [int(((len(fit) * np.array(x) - fit.sum(0)) ** 2).sum()) for _, x in inputs]
        assert part["deviation"].astype("int64").tolist() == deviation


def test_tables_without_variance_have_no_components(spark):
    same = [(1, k, [0.5, 0.25]) for k in range(5)]
    for data in ([], ODD[:4], same):
        assert whitening.whitened(spark.createDataFrame(data, SCHEMA)).collect() == []


def test_registered_components(spark, data_root):
    got = whitening.embedding_components(spark, f"{data_root}/sf0.001").toPandas()
    vectors = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").count()
    assert len(got) == 4 * vectors and got["identity_error"].max() < 1e-4
    assert got.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
