"""Vector search against the inner products of all pairs."""
from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from hourglass.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<double>, id string, rank string, score string, asks int, slice int"


def test_recall_and_scores(spark, sf_mid):
    table = spark.read.parquet(os.path.join(sf_mid, "embeddings.parquet"))
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in table.collect()}
    found: dict[int, list] = {}
    for row in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    assert sorted(found) == sorted(i for i in vectors if i % 20 == 0)
    hits = 0
    for query, answers in found.items():
        scores = matrix @ vectors[query]
        best = [i for i in ids[np.lexsort((ids, -scores.round(12)))].tolist() if i != query][:20]
        hits += len(set(best) & {i for i, _ in answers})
        np.testing.assert_allclose([s for _, s in answers], [vectors[i] @ vectors[query] for i, _ in answers], rtol=1e-12)
    assert hits >= 0.99 * 20 * len(found)


def test_ties_and_vectors_that_take_no_part(spark):
    vectors = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [2.0, 5.0], 3: None, 4: [0.0, 0.0], 5: [1.0, None], 6: [float("nan"), 1.0]}
    vectors |= {7: [float("inf"), 1.0], 8: [], 9: [-1.0, 0.0], 20: [0.0, 0.0], 40: None}
    rows = [(i, v, "", "", "", 0, 0) for i, v in vectors.items()] + [(None, [9.0, 9.0], "", "", "", 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 9, -1.0)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_repeated_query_id_with_an_unusable_vector(spark):
    rows = [(0, v, "", "", "", 0, 0) for v in (None, [0.0, 0.0], [float("nan"), 1.0], [1.0, 1.0])] + [(1, [3.0, 4.0], "", "", "", 0, 0)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 7.0)]
