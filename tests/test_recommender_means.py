"""The means that the recommender is held against, and products reviewed by the same users."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hourglass.plans import recommend_jobs, review_jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_means_equal_plain_python(spark, data_root, scale):
    data = os.path.join(data_root, scale)
    found = recommend_jobs.recommender_vs_means(spark, data).first()
    rows = review_jobs.split_reviews(spark, data).select("username", "product_id", "hours", "split").collect()
    train = [r for r in rows if r["split"] == "train"]
    cut = np.percentile([r["hours"] for r in train], 90)
    kept = [r for r in train if r["hours"] <= cut]

    def means(key):
        groups = {}
        for r in kept:
            groups.setdefault(r[key], []).append(np.log2(r["hours"] + 1))
        seen = {r[key] for r in train}
        return lambda k: np.mean(groups[k]) if k in groups else None if k in seen or None not in groups else np.mean(groups[None])

    user, product = means("username"), means("product_id")
    dev = [(r["hours"], user(r["username"]), product(r["product_id"])) for r in rows if r["split"] == "dev"]
    dev = np.array([d for d in dev if None not in d], float).reshape(-1, 3)
    assert found["dev_rows"] == len(dev) > 0
    overall = np.full(len(dev), np.mean([np.log2(r["hours"] + 1) for r in kept]))
    for name, p in (("overall_mean", overall), ("user_mean", dev[:, 1]), ("product_mean", dev[:, 2])):
        assert found[f"{name}_rmse"] == pytest.approx(np.sqrt(np.mean((2 ** np.maximum(p, 0) - 1 - dev[:, 0]) ** 2)))
        assert found[f"{name}_rmse_log"] == pytest.approx(np.sqrt(np.mean((p - np.log2(dev[:, 0] + 1)) ** 2)))
    assert found["factors_rmse"] >= 0 and found["factors_rmse_log"] >= 0


def test_other_products_of_a_given_product(spark, sf_small):
    pairs = {tuple(r) for r in review_jobs.cleaned_reviews(spark, sf_small).select("username", "product_id").dropna().collect()}
    chosen = sorted({p for _, p in pairs})[3]
    own = {u for u, p in pairs if p == chosen}
    expected = {}
    for user, product in pairs:
        if product != chosen:
            counts = expected.setdefault(product, [0, 0])
            counts[0] += 1
            counts[1] += user in own
    found = {r[0]: [r[1], r[2]] for r in recommend_jobs.also_reviewed_products(spark, sf_small, chosen).collect()}
    assert found == {p: c for p, c in expected.items() if c[1]}
    assert recommend_jobs.also_reviewed_products(spark, sf_small, "no such product").count() == 0
