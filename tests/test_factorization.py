"""Factorization against plain alternating least squares, and what it sends between tasks."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from hourglass.operators import factorization
from hourglass.operators import recommender as rec
from hourglass.operators.factorization import factorize

RANK, REG = 4, 0.1


@pytest.fixture(scope="module")
def triples():
    """Ratings made up for the test: one product has half of them, one user rates often, one pair repeats."""
    rng = np.random.default_rng(5)
    rows = [(int(u), int(i), float(r), int(f)) for u, i, r, f in zip(
        np.r_[rng.integers(0, 60, 250), np.full(30, 7)],
        np.where(rng.random(280) < 0.5, 3, rng.integers(0, 12, 280)),
        rng.normal(3, 1, 280),
        rng.integers(0, 3, 280),
    )]
    return rows + rows[:1]


@pytest.fixture(scope="module")
def ratings(spark, triples):
    return spark.createDataFrame(triples, "user_id int, product_id_index int, log_hours double, fold int")


def ridge(own: int, other: int, rows: list, factors: dict) -> dict:
    out = {}
    for key in {r[own] for r in rows}:
        mine = [r for r in rows if r[own] == key]
        x, y = np.array([factors[r[other]] for r in mine]), np.array([r[2] for r in mine])
        out[key] = np.linalg.solve(x.T @ x + REG * len(mine) * np.eye(RANK), x.T @ y)
    return out


def plain(rows: list, start: np.ndarray, iterations: int) -> tuple[dict, dict]:
    users = ridge(0, 1, rows, dict(enumerate(start)))
    for _ in range(iterations):
        products = ridge(1, 0, rows, users)
        users = ridge(0, 1, rows, products)
    return users, products


def counts_of(rows: list) -> dict[int, int]:
    return {i: sum(r[1] == i for r in rows) for i in {r[1] for r in rows}}


def test_factors_and_fold_errors_equal_plain_python(ratings, triples):
    fitted = factorize(ratings, "log_hours", counts_of(triples), RANK, REG, [1, 3], 9, 5, "fold", 3)
    start = np.random.default_rng(9).standard_normal((12, RANK))
    start /= np.linalg.norm(start, axis=1, keepdims=True)
    for n in (1, 3):
        users, products = plain(triples, start, n)
        for found, expected in zip(fitted.factors(n), (users, products)):
            found = {r["id"]: r["features"] for r in found.collect()}
            assert found.keys() == expected.keys()
            assert all(np.allclose(found[k], expected[k], atol=1e-3) for k in found)
        for fold, error in enumerate(fitted.errors[n]):
            users, products = plain([r for r in triples if r[3] != fold], start, n)
            left = [r for r in triples if r[3] == fold and r[0] in users and r[1] in products]
            assert error == pytest.approx(np.sqrt(np.mean([(users[u] @ products[i] - r) ** 2 for u, i, r, _ in left])), rel=1e-3)


@pytest.mark.parametrize("models", [1, 3])
def test_models_can_take_turns(ratings, triples, monkeypatch, models):
    def fit():
        fitted = factorize(ratings, "log_hours", counts_of(triples), RANK, REG, [1, 3], 9, 5, "fold", 3)
        return fitted.errors, fitted.products

    errors, products = fit()
    monkeypatch.setattr(factorization, "FACTORS_PER_PASS", models * 12)
    monkeypatch.setattr(factorization, "PRODUCTS_PER_BLOCK", 2)
    found = fit()
    for n in (1, 3):
        assert found[0][n] == pytest.approx(errors[n], rel=1e-5)
        assert np.allclose(found[1][n], products[n], atol=1e-5, equal_nan=True)


def test_users_stay_in_place_with_many_products(spark, monkeypatch):
    def leave(*_):
        raise AssertionError("left to an algorithm that sends user factors between tasks")

    monkeypatch.setattr(rec.Factorizer, "_spark_als", leave)
    many = spark.range(120_000).selectExpr("int(id % 30000) as user_id", "int(id) as product_id_index", "1 + id % 5 as log_hours")
    model = rec.als(rank=2, max_iter=1, blocks=4).fit(many)
    assert (model.userFactors.count(), model.itemFactors.count()) == (30_000, 120_000)


def test_only_needed_users_are_solved_for(monkeypatch):
    solved, solve = [], factorization.user_factors

    def count(row, *rest):
        solved.append(len(set(row.tolist())))
        return solve(row, *rest)

    monkeypatch.setattr(factorization, "user_factors", count)
    # Three users; the block owns the first rating of each, which lies in fold 0, 0 and 1.
    users = pa.record_batch(
        [pa.array(x) for x in ([[0, 1]] * 3, [np.float32([2, 3])] * 3, [[0, 1], [0, 1], [1, 0]], [[True, False]] * 3)],
        ["items", "ratings", "folds", "own"],
    )
    products = SimpleNamespace(value=(np.ones((3, 2, RANK), np.float32), frozenset()))
    for teach, test, expected in ((True, False, [1, 2, 3]), (False, True, [2, 1, 0]), (True, True, [3, 3, 3])):
        solved.clear()
        list(factorization._pass(products, REG, teach, test)([users]))
        assert solved == expected


def test_review_texts_are_not_cached_for_the_recommender(spark, tmp_path):
    from hourglass.plans.recommend_jobs import RecommenderInputs
    from hourglass.schema import REVIEW_SCHEMA

    # Reviews made up for the test.
    values = {"text": "fun", "hours": 1.0, "early_access": False, "date": "2015-01-01", "page_order": 0, "page": 1}
    rows = [{"row_id": i, "username": f"u{i % 5}", "product_id": f"p{i % 3}", **values} for i in range(30)]
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/reviews.parquet")
    inputs = RecommenderInputs(spark, str(tmp_path))
    assert "text" not in inputs.rows.columns + inputs.train.columns + inputs.dev.columns


@pytest.mark.parametrize("tuned", [False, True])
def test_more_iterations_shuffle_no_more(spark, ratings, tuned):
    def fit(iterations: int) -> rec.FactorModel:
        if tuned:
            return rec.cross_validate(ratings, [1, iterations], blocks=3)[0]
        return rec.als(rank=RANK, max_iter=iterations, blocks=3).fit(ratings)

    def shuffled(iterations: int) -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        before = context.statusStore().executorSummary("driver").totalShuffleWrite()
        fit(iterations).userFactors.count()
        context.listenerBus().waitUntilEmpty()
        spark.catalog.clearCache()
        return context.statusStore().executorSummary("driver").totalShuffleWrite() - before

    few, many = shuffled(2), shuffled(12)
    assert many < 1.5 * few


def test_top_products_equal_plain_python(spark, monkeypatch):
    rng = np.random.default_rng(2)
    users, products = rng.normal(size=(9, RANK)), rng.normal(size=(7, RANK))
    tables = [
        spark.createDataFrame([(f"{name}{i}", float(i), x.tolist()) for i, x in enumerate(factors)], "value string, index double, features array<float>")
        for name, factors in (("u", users), ("p", products))
    ]
    expected = {(f"u{u}", rank + 1): f"p{p}" for u, s in enumerate(users @ products.T) for rank, p in enumerate(np.argsort(-s)[:3])}
    for slice_size in (100, 3):
        monkeypatch.setattr(rec, "MAX_BROADCAST_PRODUCTS", slice_size)
        found = rec.top_products(*tables, 3).collect()
        assert {(r["username"], r["rank"]): r["product_id"] for r in found} == expected and len(found) == 27


def test_unknown_keys_take_the_factors_of_the_extra_id(spark, tmp_path, monkeypatch):
    from hourglass.plans.recommend_jobs import SavedRecommender

    schema = "kind string, value string, rows long, index double, features array<float>"
    # Keys made up for the test: "b" is known but has no factors.
    users = [("user", "a", 2, 0.0, [1.0, 2.0]), ("user", "b", 1, 1.0, None), ("user", None, None, 2.0, [0.0, 1.0])]
    products = [("product", "x", 3, 0.0, [1.0, 0.5])]
    for name, rows in (("users", users), ("products", products)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
    asked = spark.createDataFrame([("a", "x"), ("b", "x"), ("new", "x"), (None, "x"), ("a", "new"), ("a", None)], "username string, product_id string")
    for joined in (100, 0):
        monkeypatch.setattr(rec, "MAX_JOINED_PRODUCTS", joined)
        found = {r["username"]: r["prediction"] for r in SavedRecommender(spark, str(tmp_path)).score(asked).collect()}
        assert found == pytest.approx({"a": 3.0, "new": 2**0.5 - 1, None: 2**0.5 - 1})
