"""Whitened vectors against a dense decomposition of the whole matrix."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyspark.llm.whitening import FixedPoint, fit_whitening, whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def made_up_vectors(n=300, size=12, seed=5):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, size)) * np.logspace(0, -2, size) @ rng.normal(size=(size, size))
    return mixed.astype(np.float32)


def test_whitening_equals_a_dense_decomposition(spark):
    vectors = made_up_vectors()
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 12, None), (903, [float("nan")] + [0.0] * 11, "x"),
           (904, [float("inf")] * 12, "x"), (905, [1.0, 2.0], "x"), rows[3], (None, rows[4][1], None)]
    used = np.vstack([vectors, vectors[3], vectors[4]]).astype(float)
    ids = [*range(300), 3, None]
    x = np.floor(1024 * used).astype(np.int64) + 50
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    fit = fit_whitening(docs.select("embedding"), 8, FixedPoint(1024, 50))
    centred = (x - x.mean(axis=0))
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:8]
    want = centred @ axes[:, order] / np.sqrt(values[order])
    got = whiten(docs, "vec_id", "embedding", fit).collect()
    assert fit.n == 302 and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, values[order] / values.sum(), rtol=1e-8)
    exact = [int(((len(x) * row.astype(object) - x.sum(axis=0)) ** 2).sum()) for row in x]
    assert Counter((r["vec_id"], r["deviation"]) for r in got) == Counter(zip(ids, exact))
    place = {key: i for i, key in enumerate(ids)}
    found = np.array([r["whitened"] for r in got])
    want = want[[place[r["vec_id"]] for r in got]]
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-7)


@pytest.mark.parametrize("decay", [0, 5])
def test_nearly_dependent_columns(spark, decay):
    rng = np.random.default_rng(1)
    base = rng.integers(-10**6, 10**6, (400, 5)).astype(float)
    columns = np.column_stack([base, base[:, 0] + base[:, 1] + (rng.integers(-3, 4, 400) if decay else 0), np.full(400, 7.0)])
    docs = spark.createDataFrame([(v.tolist(),) for v in columns], "v array<double>")
    fit = fit_whitening(docs, numbers=FixedPoint(1, 0))
    assert len(fit.explained) == (6 if decay else 5)
    assert fit.identity_error < 1e-6


def test_tables_without_variance_give_no_rows(spark, tmp_path):
    for i, rows in enumerate([[], [(1, None, None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], [(1, [float("nan")], None)]]):
        folder = tmp_path / str(i)
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "embeddings.parquet"))
        assert whitened_embeddings(spark, str(folder)).count() == 0


def test_every_vector_returns_on_every_component(spark, sf_small):
    rows = whitened_embeddings(spark, sf_small)
    total = spark.read.parquet(f"{sf_small}/embeddings.parquet").count()
    assert Counter(r["component"] for r in rows.collect()) == {i: total for i in range(1, 33)}
