"""Toxicity scores on held-out labels, and the index against all examples."""
from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourglass.llm.toxicity import NEIGHBOURS, fit_toxicity, toxicity_scores, word_counts


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(tables):
    docs, labels = tables
    return fit_toxicity(docs, labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0))


def test_held_out_accuracy(tables, model):
    docs, labels = tables
    marks = {i: t for i, t in labels.select("doc_id", "toxic").collect() if t is not None and zlib.crc32(str(i).encode()) % 5 == 0}
    found = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, model).collect() if r["doc_id"] in marks}
    assert all(0 <= s <= 1 for s in found.values())
    pairs = [(found[i] >= 0.5, marks[i] == 1) for i in found]
    hits, called, toxic = sum(a and b for a, b in pairs), sum(a for a, _ in pairs), sum(b for _, b in pairs)
    print(f"precision {hits}/{called}, recall {hits}/{toxic}, of {len(pairs)}")
    assert hits >= 0.9 * called and hits >= 0.9 * toxic


def test_neighbours_are_the_nearest_of_all_examples(tables, model):
    texts = tables[0].select("text").limit(400).toArrow().column(0).combine_chunks()
    words, weights, begins = model.vectors(*word_counts(texts, model.vocabulary), len(texts))
    word_of_posting = np.repeat(np.repeat(np.arange(len(model.weights)), np.diff(model.lists)), np.diff(model.parts))
    checked = 0
    for a, b in zip(begins[:-1], begins[1:]):
        every = np.zeros(len(model.weights))
        every[words[a:b]] = weights[a:b]
        all_similar = np.bincount(model.holders, model.values * every[word_of_posting], len(model.ids))
        best = [s for s in sorted(all_similar.tolist(), reverse=True) if s > 1e-8][:NEIGHBOURS]
        found, similar = model.nearest(words[a:b], weights[a:b])
        np.testing.assert_allclose(similar[: len(best)], best, atol=1e-9)
        np.testing.assert_allclose(all_similar[found], similar, atol=1e-9)
        checked += len(found) > 0
    assert checked


def test_terms_of_two_examples_count(spark):
    """Texts made up for this test: each telling word stands in two examples only."""
    rows = [(i, f"{chr(97 + i // 2) * 6} here" if i < 30 else "we are here", int(i < 30)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    ((score, best),) = fit_toxicity(docs, docs).scores(pa.array(["cccccc today"]))
    assert score >= 0.5 and len(best) == 2


def test_odd_rows_and_no_labels(spark, tables, model):
    rows = spark.createDataFrame([(None, "ᚠ", 1.0), (1, None, 1.0), (1, "", 1.0), (2, "ᚱ " * 200_000, 1.0)], "doc_id bigint, text string, score double")
    assert [r["score"] for r in toxicity_scores(rows, model).collect()] == [model.share] * 4
    none = fit_toxicity(tables[0], tables[1].limit(0))
    assert {r["score"] for r in toxicity_scores(rows, none).collect()} == {0.0}


def test_examples_are_read_to_their_end(spark):
    """Texts made up for this test, whose one telling word follows 24,000 harmless characters."""
    rows = [(i, "calm " * 4800 + ("grumblefoo" if i % 3 == 0 else "pleasant"), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs, docs)
    (toxic, _), (harmless, _) = model.scores(pa.array(["you grumblefoo", "calm pleasant"]))
    assert toxic >= 0.5 > harmless
