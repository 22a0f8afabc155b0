"""Distributed order statistics, positions and splits against NumPy and plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.operators import ordering, splits


@pytest.mark.parametrize("seed", [0, 1])
def test_order_statistics_match_sorting(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.integers(0, 50, 300).astype(float), rng.normal(0, 1e6, 300), [7.0] * 400])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    ranks = [1, 2, 500, 999, len(values)]
    got = ordering.order_statistics(df, "x", ranks, buckets=16)
    xs = np.sort(values)
    assert all(got[r] == xs[r - 1] for r in ranks)


def test_exact_percentiles_match_numpy(spark):
    values = [1.0, 2.0, 3.0, 10.0, 10.0, 4.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = ordering.exact_percentiles(df, "x", [0.5, 0.8, 0.9])
    for q in (0.5, 0.8, 0.9):
        assert abs(got[q] - float(np.percentile(values, q * 100))) < 1e-12


def test_with_position_is_consecutive(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(100)], "f string, n bigint").repartition(7)
    got = ordering.with_position(df, ["f", "n"], "pos").collect()
    order = sorted((r["f"], r["n"]) for r in got)
    pos = {(r["f"], r["n"]): r["pos"] for r in got}
    assert [pos[k] for k in order] == list(range(100))


def test_ordered_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i * 3 + 1,) for i in range(101)], "row_id bigint")
    a = {r[0]: r[1] for r in ordering.ordered_split(df.repartition(1)).collect()}
    b = {r[0]: r[1] for r in ordering.ordered_split(df.repartition(9)).collect()}
    assert a == b
    train = sorted(k for k, v in a.items() if v == "train")
    assert len(train) == 80 and max(train) < min(k for k, v in a.items() if v == "dev")


def test_head_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(50, 0, -1)], "row_id bigint")
    assert sorted(r[0] for r in ordering.head_rows(df, 7).collect()) == list(range(1, 8))
    assert ordering.head_rows(df, 0).count() == 50


def test_sample_and_split_are_seeded_and_stable(spark):
    df = spark.range(2000).withColumnRenamed("id", "row_id")
    s1 = sorted(r[0] for r in splits.sample_rows(df.repartition(3), 0.05, 42).collect())
    s2 = sorted(r[0] for r in splits.sample_rows(df.repartition(11), 0.05, 42).collect())
    s3 = sorted(r[0] for r in splits.sample_rows(df, 0.05, 7).collect())
    assert s1 == s2 and s1 != s3
    assert abs(len(s1) - 100) <= 4 * (0.0475 * 2000) ** 0.5 + 1
    t = splits.random_split(df, (0.8, 0.2), 42)
    n_train = t.filter(F.col("split") == "train").count()
    assert abs(n_train - 1600) <= 4 * (0.16 * 2000) ** 0.5 + 1
    both = t.join(splits.sample_rows(df, 0.05, 42), "row_id").groupBy("split").count().collect()
    assert len(both) == 2  # the sample is not confined to one part of the split


def test_grouped_percentiles_match_numpy(spark):
    from hourglass.operators.grouped_percentiles import grouped_percentiles

    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.integers(0, 40, 3000)]  # one group holds most rows, many ties
    rows += [(None, float(v)) for v in rng.normal(0, 1e5, 200)]  # the NULL group
    rows += [("one", 7.5), ("pair", 1.0), ("pair", 4.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    got = {r["g"]: (r["p50"], r["p90"]) for r in grouped_percentiles(df, ["g"], "x", [0.5, 0.9], ["p50", "p90"], buckets=8).collect()}
    for g in ("hot", None, "one", "pair"):
        xs = [x for k, x in rows if k == g and x is not None]
        want = (np.percentile(xs, 50), np.percentile(xs, 90))
        assert abs(got[g][0] - want[0]) < 1e-9 * max(1, abs(want[0])) and abs(got[g][1] - want[1]) < 1e-9 * max(1, abs(want[1]))
    assert "empty" not in got


def test_grouped_percentiles_refinement_path(spark):
    """With the distinct-value bound set to 1, every group takes the refinement path."""
    from hourglass.operators.grouped_percentiles import grouped_percentiles

    rng = np.random.default_rng(8)
    rows = [("hot", float(v)) for v in rng.integers(0, 40, 2000)] + [(None, float(v)) for v in rng.normal(0, 1e5, 100)]
    df = spark.createDataFrame(rows, "g string, x double")
    spark.conf.set("hourglass.percentile.maxDistinct", "1")
    try:
        got = {r["g"]: r["p"] for r in grouped_percentiles(df, ["g"], "x", [0.9], ["p"], buckets=8).collect()}
    finally:
        spark.conf.unset("hourglass.percentile.maxDistinct")
    for g in ("hot", None):
        want = np.percentile([x for k, x in rows if k == g], 90)
        assert abs(got[g] - want) < 1e-9 * max(1, abs(want))


def test_keyless_sample_and_split(spark):
    df = spark.range(1000).select(F.col("id").alias("v"))
    assert 0 < splits.sample_rows(df, 0.1, 1, key=None).count() < 200
    parts = splits.random_split(df, (0.8, 0.2), 1, key=None)
    assert parts.count() == 1000 and parts.select("v").distinct().count() == 1000


def test_order_statistics_on_huge_integer_keys(spark):
    base = 500_000_000_000_000_000
    keys = [base + i for i in range(0, 3000, 3)] + [base + 7, base + 7]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    want = sorted(keys)
    got = ordering.order_statistics(df, "k", [1, 2, 500, 1001, len(keys)], buckets=4)
    assert all(got[r] == want[r - 1] for r in (1, 2, 500, 1001, len(keys)))
