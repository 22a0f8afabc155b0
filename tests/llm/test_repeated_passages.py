"""Removal of repeated passages, made up for these tests from numbered words."""
from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from hourglass.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id bigint, text string, id string, row int, lines string, removed_lines string, claims int"


def lines(name: str, count: int, words: int) -> list[str]:
    return [" ".join(f"{name}{i}-{k}" for k in range(words)) for i in range(count)]


def cleaned(spark, texts: dict) -> dict:
    rows = [(i, t, "", 0, "", "", 0) for i, t in texts.items()]
    result = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert result.columns == ["doc_id", "text", "id", "row", "lines", "claims", "removed_lines"]
    return {r["doc_id"]: (r["text"], [tuple(s) for s in r["removed_lines"]]) for r in result.collect()}


@pytest.mark.parametrize("count, words", [(1, 60), (6, 10), (40, 3), (100, 20)])
def test_all_but_the_first_occurrence_go(spark, count, words):
    passage = lines("p", count, words)
    texts = {i: "\n".join(lines(f"a{i}", i, 5) + passage + lines(f"b{i}", 2, 12)) for i in range(8)}
    result = cleaned(spark, texts)
    assert result[0] == (texts[0], [])
    for i in range(1, 8):
        assert result[i] == ("\n".join(lines(f"a{i}", i, 5) + lines(f"b{i}", 2, 12)), [(i, i + count)])


def test_passage_whose_lines_first_occur_in_different_texts(spark):
    a, b, c = lines("p", 3, 20)
    passage = "\n".join([a, b, c])
    texts = {1: a, 2: b, 3: c, 10: f"ten\n{passage}", 20: f"{passage}\ntwenty"}
    assert cleaned(spark, texts) == {i: (t, []) for i, t in texts.items()} | {20: ("twenty", [(0, 3)])}


def test_blocks_of_one_short_line_keep_their_first_fifty_words(spark):
    texts = {1: "\n".join(["same line"] * 180), 2: "\n".join(["other", *["same line"] * 30, "end"])}
    kept = "\n".join(["same line"] * 25)
    assert cleaned(spark, texts) == {1: (kept, [(25, 180)]), 2: ("other\nend", [(1, 31)])}


def test_every_repeated_span_of_random_texts_is_found(spark):
    pick = random.Random(5)
    kinds = ["", *(" ".join([f"w{n}"] * n) for n in (1, 2, 3, 5, 9))]
    texts = {i: [pick.choice(kinds) for _ in range(pick.randint(1, 14))] for i in range(60)}
    spans = [(i, b, e) for i, t in texts.items() for b in range(len(t)) for e in range(b + 1, len(t) + 1)]
    first, expected = {}, {i: set() for i in texts}
    for i, b, e in spans:
        origin, begin = first.setdefault(tuple(texts[i][b:e]), (i, b))
        if len(" ".join(texts[i][b:e]).split()) >= 12 and (origin != i or begin + e - b <= b):
            expected[i].update(range(b, e))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id int, text string")
    found = {r["doc_id"]: {n for s in r["removed_lines"] for n in range(*s)} for r in drop_repeated_passages(docs, min_words=12).collect()}
    assert found == expected and any(expected.values())


def test_short_passages_and_odd_texts_stay(spark):
    short = "\n".join(lines("s", 4, 12))
    texts = {1: f"{short}\none", 2: f"two\n{short}", 3: None, 4: "", 5: "\n\n\n", 6: "\n\n\n", 7: "x", 8: "x\r\n"}
    assert cleaned(spark, texts) == {i: (t, []) for i, t in texts.items()}


def test_passages_within_a_text_copies_and_rows_without_id(spark):
    passage = "\n".join(lines("p", 5, 12))
    rows = [(1, f"{passage}\nmiddle\n{passage}"), (2, passage), (2, passage), (None, passage)]
    docs = spark.createDataFrame([(i, t, "", 0, "", "", 0) for i, t in rows], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["text"]) for r in drop_repeated_passages(docs).collect())
    assert found == [(0, passage), (1, f"{passage}\nmiddle"), (2, ""), (2, "")]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_lines_of_fifty_words_stay_once_in_the_documents_table(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    before, after = defaultdict(int), defaultdict(int)
    for table, seen in ((docs, before), (drop_repeated_passages(docs), after)):
        for (text,) in table.select("text").collect():
            for line in (text or "").split("\n"):
                if len(line.split()) >= 50:
                    seen[line] += 1
    assert before.keys() == after.keys() and max(before.values()) > 1
    assert set(after.values()) == {1}
