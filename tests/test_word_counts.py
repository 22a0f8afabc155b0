"""Word counts of texts, and TF-IDF weights of rows whose words are all unknown."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hourglass.functions.text import count_words, fold_to_ascii, remove_words, tokenize
from hourglass.operators.features import term_rows_of, tfidf

# Texts made up for the test.
TEXTS = ["The game, the GAME! a b", "Caf\u00e9 \ufb01ne caf\u00e9 \u0130stanbul", "the", "", None, "x_1 x_1\nthe 22"]


def test_word_counts_equal_counted_tokens(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "row_id long, text string")
    tokens = remove_words(tokenize(fold_to_ascii("text")), ["the"])
    found = rows.select(count_words("text", ["the"]).alias("counts"), tokens.alias("tokens")).collect()
    for row in found:
        assert [(term, row["tokens"].count(term)) for term in dict.fromkeys(row["tokens"])] == [tuple(c) for c in row["counts"]]
    assert [len(row["counts"]) for row in found] == [1, 3, 0, 0, 0, 2]


def test_terms_are_counted_once_and_never_grouped(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "row_id long, text string")
    terms = term_rows_of(rows, ["the"], [])
    assert "Aggregate" not in terms._jdf.queryExecution().executedPlan().toString()
    assert {r["row_id"] for r in terms.filter("term is null").collect()} == {2, 3, 4}


def test_rows_of_unseen_terms_keep_one_placeholder(spark):
    terms = spark.createDataFrame(
        [(1, "good", 3), (1, "bad", 2), (1, "new", 9), (2, "new", 1), (2, "odd", 1), (3, None, None)], "row_id long, term string, count long"
    )
    idf = spark.createDataFrame([("good", 1.0), ("bad", 2.0)], "term string, idf double")
    found = sorted(map(tuple, tfidf(terms, idf, []).withColumn("weight", F.round("weight", 9)).collect()), key=str)
    assert found == [(1, "bad", 2, round(4 / math.hypot(3, 4), 9)), (1, "good", 3, round(3 / math.hypot(3, 4), 9)), (2, None, None, None), (3, None, None, None)]
