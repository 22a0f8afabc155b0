"""Whitened embeddings against an eigendecomposition of the whole covariance."""
from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourglass.llm.whitening import Spectrum, updated, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string, x int"


def check(rows: list, vectors: dict, components: int = 4) -> None:
    """Compares ``rows`` with the covariance of the distinct rounded vectors."""
    x = {i: np.floor(256 * np.array(v, float)) for i, v in vectors.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    assert len(rows) == components * len(vectors)
    signs = {}
    for r in rows:
        k = r["component"] - 1
        own = x[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == int(((n * own - total) ** 2).sum())
        expected = (own - total / n) @ directions[:, k] / np.sqrt(values[k])
        if k not in signs and abs(expected) > 0.1:
            signs[k] = np.sign(expected * r["whitened"])
        assert abs(r["whitened"] * signs.get(k, 1) - expected) < 1e-8 or k not in signs
        assert abs(r["explained"] - values[k] / fit.var(axis=0).sum()) < 1e-12 and r["identity_error"] < 1e-9


def test_equals_a_whole_decomposition(spark, sf_mid):
    table = spark.read.parquet(os.path.join(sf_mid, "embeddings.parquet"))
    vectors = {r["vec_id"]: r["embedding"] for r in table.collect() if r["embedding"] is not None}
    check(whiten(table.repartition(5)).collect(), vectors)


def test_many_partitions_are_combined_in_steps(spark):
    random = np.random.default_rng(1)
    vectors = {i: (random.standard_normal(6) * [9, 7, 5, 3, 1, 1]).astype(np.float32).tolist() for i in range(300)}
    table = spark.createDataFrame([(i, v, "", 0) for i, v in vectors.items()], SCHEMA).repartition(50)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        check(whiten(table).collect(), vectors)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_odd_rows(spark):
    good = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-1.0, 0.5]), (3, [-1.0, 0.5]), (None, [0.25, 0.25])]
    bad = [(5, None), (6, []), (7, [None, 1.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (10, [1.0])]
    rows = whiten(spark.createDataFrame([(*r, "", 0) for r in good + bad], SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in rows) == sorted((i or 0, k, 4) for i, _ in good for k in (1, 2))
    for table in (bad[:5], [], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):  # nothing to fit, no rows, no variance
        assert whiten(spark.createDataFrame([(*r, "", 0) for r in table], SCHEMA)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], "", 0) for i in range(5)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}


def test_deviations_beyond_64_bits_are_null(spark):
    rows = spark.createDataFrame([(i, [v, 1.0 * i], "", 0) for i, v in enumerate([1e15, -1e15, 0.0])], SCHEMA)
    assert {r["deviation"] for r in whiten(rows).collect() if r["vec_id"] < 2} == {None}


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 7), st.lists(st.lists(st.integers(-3, 3), min_size=7, max_size=7), min_size=1, max_size=40), st.booleans())
def test_spectra_follow_the_scatter(d, rows, wide):
    """Small whole numbers give many equal and many zero eigenvalues."""
    x = np.array(rows, float)[:, :d] * (1e3 ** np.arange(d) if wide else 1)
    halves = [Spectrum.empty(d), Spectrum.empty(d)]
    for i, row in enumerate(x):
        halves[i % 2].add(row)
    whole = halves[0]
    if halves[1].count:
        whole.combine(halves[1])
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    size = max(1.0, np.abs(scatter).max())
    assert whole.count == len(x) and np.allclose(whole.mean, x.mean(axis=0))
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - scatter).max() < 1e-11 * size
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(d)).max() < 1e-11


@pytest.mark.parametrize("close", [0.0, 1e-14, 1e-9, 1e-3])
def test_close_eigenvalues_keep_orthogonal_vectors(close):
    values = np.array([1.0, 1 + close, 1 + 2 * close, 5.0])
    new, vectors = updated(values, np.eye(4), np.array([0.3, 1e-7, 0.2, 1.0]))
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-13
    assert np.allclose(vectors * new @ vectors.T, np.diag(values) + np.outer(*[[0.3, 1e-7, 0.2, 1.0]] * 2), atol=1e-13)
