"""Near-duplicate groups against a comparison of all pairs."""
from __future__ import annotations

import os
import re
from itertools import combinations
from random import Random

import pytest

from hourglass.llm.near_duplicates import _cells, _members, near_duplicates

SCHEMA = "doc_id bigint, text string, id string, component_id int, same string"


def shingles(text: str | None, n: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def expected(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple]:
    sets = {i: shingles(t, n) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def found(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, sf_small, n, percent):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert found(near_duplicates(docs, shingle_words=n, min_percent=percent)) == expected(texts, n, percent)


def test_chains_copies_and_empty_texts(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(words[i : i + 150]) for i in range(0, 40, 5)}  # each like its neighbours only
    texts |= {100 + i: "One two  THREE four\tfive six" for i in range(30)} | {140: "one two three four five six"}
    texts |= {200: None, 201: "", 202: " \n\t", 203: "Hi", 204: "hi", 205: "hi there", 206: " ", 207: "wort " * 50_000}
    rows = [(i, t, "x", 1, None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = found(near_duplicates(docs, shingle_words=3, min_percent=85))
    assert result == expected(texts, 3, 85)
    assert result[35][1] == 0 and result[140][1] == 100 and result[204] == (1, 203, False)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d", "", 0, ""), (1, "a b c d", "", 0, ""), (1, "a b c d", "", 0, ""), (2, "A b c d", "", 0, "")]
    result = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=3).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in result) == [
        (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False),
    ]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def edited_copies(copies: int, edits: list[int]) -> dict[int, str]:
    """Copies of one invented text, each with its own words at random places."""
    random = Random(7)
    texts = {}
    for i in range(copies):
        words = [f"w{k}" for k in range(300)]
        for place in random.sample(range(300), edits[i % len(edits)]):
            words[place] = f"x{random.randrange(10**9)}"
        texts[i] = " ".join(words)
    return texts


@pytest.mark.parametrize("cell_values", [1 << 18, 1500])
def test_copies_about_as_far_apart_as_the_limit(spark, cell_values):
    texts = edited_copies(120, [2, 5, 7, 9, 11])
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in texts.items()], SCHEMA)
    wanted = expected(texts, 3, 85)
    assert 10 < len({component for _, component, _ in wanted.values()}) < 110
    assert found(near_duplicates(docs, shingle_words=3, min_percent=85, cell_values=cell_values)) == wanted


def test_unlinked_copies_are_not_listed_in_pairs(spark):
    buckets = [(f"{band}-{i * band % 3}", i) for i in range(400) for band in range(24)]
    members = _members(spark.createDataFrame(buckets, "bucket string, id int"))
    assert members.count() <= 24 * 400
    apart = members.selectExpr("id", "lead", "300L n", "false linked", "cast('12345678' as binary) apart")
    none = spark.createDataFrame([], "id int, component int")
    assert _cells(apart, none, 1 << 18).count() <= 2 * apart.count()
