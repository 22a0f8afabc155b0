"""Trees on sparse text features: how many terms they see decides what they can learn."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import SparseVector

from hourglass.operators.trees import text_vectors
from hourglass.plans.model_jobs import boosted_trees_classes
from hourglass.schema import REVIEW_SCHEMA


@pytest.fixture(scope="module")
def reviews(spark, tmp_path_factory) -> str:
    """Made-up reviews of 230 usual words; half of them also hold a rarer one, and only they played for long."""
    folder, draw = tmp_path_factory.mktemp("reviews"), random.Random(5)
    rows = []
    for i in range(900):
        long = draw.random() < 0.5
        words = [f"usual{k}" for k in range(230) if draw.random() < 0.7] + ["masterpiece"] * long
        hours = draw.uniform(100, 110) if long else draw.uniform(1, 10)
        rows.append((i, f"user{i}", "1", " ".join(words), hours, False, "2015-01-01", 1.0, 0, 1, None, None))
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(str(folder / "reviews.parquet"))
    spark.createDataFrame([("the",)], "word string").write.parquet(str(folder / "stop_words.parquet"))
    return str(folder)


def test_a_rare_but_telling_word_changes_predictions(spark, reviews):
    table = spark.read.parquet(f"{reviews}/reviews.parquet")
    telling = {r["row_id"] for r in table.filter("text like '%masterpiece%'").select("row_id").collect()}

    def found_long(**limit) -> float:
        dev = [r for r in boosted_trees_classes(spark, reviews, **limit).collect() if r["row_id"] in telling]
        return sum(r["prediction"] for r in dev) / len(dev)

    assert found_long() == 1.0
    assert found_long(tree_terms=200) < 0.9


def test_vectors_hold_the_weights_of_top_terms(spark):
    weights = spark.createDataFrame([(1, "b", 0.5), (1, "a", 0.25), (1, "rare", 0.8), (2, None, None)], "row_id long, term string, weight double")
    rows = spark.createDataFrame([(1, "b a rare", True), (2, "?", False)], "row_id long, text string, early_access boolean")
    top = spark.createDataFrame([("a", 0), ("b", 3)], "term string, index int")
    found = {r["row_id"]: (r["length"], r["text_vec"]) for r in text_vectors(weights, rows, top, 5, []).collect()}
    assert found == {1: (8, SparseVector(5, {0: 0.25, 3: 0.5})), 2: (1, SparseVector(5, {}))}
