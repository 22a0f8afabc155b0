"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""
from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, removed_lines string, component_id int"


def words(first: int, count: int) -> str:
    return " ".join(f"word{i}" for i in range(first, first + count))


def kept(spark, stage, texts: dict, folder: str = "") -> dict:
    docs = spark.createDataFrame([(i, t, "own", 3) for i, t in texts.items()], SCHEMA)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all((r["removed_lines"], r["component_id"]) == ("own", 3) for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_repeated_lines_go_and_other_columns_stay(spark):
    passage = words(0, 60)
    texts = {1: f"{words(100, 9)}\n{passage}", 2: f"{passage}\n{words(200, 9)}", 3: passage, 4: None, 5: "", None: passage}
    result = kept(spark, corpus_pipeline.drop_repeated_lines, texts)
    assert result == {1: texts[1], 2: words(200, 9), 4: None, 5: "", None: passage}


def test_one_of_each_group_stays(spark):
    text = words(0, 100)
    texts = {1: text, 2: text.upper(), 3: f"{text} more", 4: words(500, 100), 5: None, 6: "", None: text}
    assert sorted(kept(spark, corpus_pipeline.drop_near_duplicates, texts), key=str) == [1, 4, 5, 6, None]


def test_documents_with_benchmark_items_go(spark, tmp_path):
    items = [("long", words(0, 30)), ("short", words(100, 7)), ("phrase", words(200, 3)), ("none", None), (None, words(300, 20))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {
        1: f"so {words(5, 10)} it is", 2: f"so {words(5, 9)} it is", 3: f"so {words(100, 7)} it is",
        4: f"so {words(100, 6)} it is", 5: f"so {words(200, 3)} it is", 6: None, 7: "",
    }
    assert sorted(kept(spark, corpus_pipeline.drop_contaminated, texts, str(tmp_path))) == [2, 4, 5, 6, 7]


def test_toxic_documents_go(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).select("doc_id", "toxic")
    left = corpus_pipeline.drop_toxic(spark, docs, sf_mid)
    assert left.columns == docs.columns
    share = labels.join(left.select("doc_id").distinct().withColumn("left", F.lit(1)), "doc_id", "left")
    shares = dict(share.dropna(subset=["toxic"]).groupBy("toxic").agg(F.count("left") / F.count("*")).collect())
    assert shares[1] <= 0.1 and shares[0] >= 0.98


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, sf_small, stage):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).filter("false")
    assert stage(spark, docs, sf_small).count() == 0
