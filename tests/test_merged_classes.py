"""Naive Bayes jobs on reviews most of which have no play time, so that both hours classes merge."""
from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hourglass.plans import model_jobs


@pytest.fixture(scope="module")
def mostly_zero(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("merged"))
    reviews = spark.read.parquet(os.path.join(sf_small, "reviews.parquet"))
    zero = F.col("hours").isNotNull() & (F.pmod(F.xxhash64("row_id"), F.lit(10)) < 7)
    reviews.withColumn("hours", F.when(zero, 0.0).otherwise(F.col("hours"))).write.parquet(f"{folder}/reviews.parquet")
    spark.read.parquet(os.path.join(sf_small, "stop_words.parquet")).write.parquet(f"{folder}/stop_words.parquet")
    return folder


def test_an_absent_class_has_no_score(spark, mostly_zero):
    rows = model_jobs.naive_bayes_text(spark, mostly_zero).collect()
    assert rows and all(r["score_0"] is not None and r["score_1"] is None and r["nb_pred"] == 0 for r in rows)


@pytest.mark.parametrize("job", ["nb_dev_accuracy", "naive_bayes_mixed", "nb_bins_sweep", "classify_unlabelled_reviews", "estimate_hours", "linear_regression_hours", "temporal_transfer"])
def test_jobs_run(spark, mostly_zero, job):
    assert getattr(model_jobs, job)(spark, mostly_zero).collect() is not None


def test_the_random_guess_still_takes_both_classes(spark, mostly_zero):
    assert 0.3 < model_jobs.random_baseline(spark, mostly_zero).first()["accuracy"] < 0.7
