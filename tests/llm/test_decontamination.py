"""Benchmark passages against a lookup of every window in every document."""
from __future__ import annotations

import os
import re

from hourglass.llm.decontamination import benchmark_overlaps

DOCS = "doc_id bigint, text string, id string, n_words int, spans string"
ITEMS = "item_id string, text string, id int"


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs: dict, items: dict, span: int = 10) -> dict[int, tuple]:
    owners: dict[tuple, set[str]] = {}
    for item, text in items.items():
        own = words(text)
        n = min(span, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            owners.setdefault(tuple(own[i : i + n]), set()).add(item)
    out = {}
    for doc, text in docs.items():
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in owners}:
            for i in range(len(own) - n + 1):
                if (window := tuple(own[i : i + n])) in owners:
                    hit |= set(range(i, i + n))
                    found |= owners[window]
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def found(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_words"], sum(e - b for b, e in r["spans"]), r["item_ids"]) for r in df.collect()}


def test_overlaps_equal_those_of_all_windows(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf_mid, "benchmark.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    result = found(benchmark_overlaps(docs, items))
    assert result == expected(texts, {str(r["item_id"]): r["text"] for r in items.collect()})
    assert any(hit for _, hit, _ in result.values())


def test_short_items_edges_and_odd_rows(spark):
    long = " ".join(f"q{i}" for i in range(14))
    items = {"b": long, "a": "Two words", "c": "", "d": None, "e": "--", "f": "two WORDS", "g": "é1"}
    texts = {
        1: f"x {long.upper()} y", 2: " ".join(long.split()[4:14]), 3: " ".join(long.split()[:9]),
        4: "two,words two", 5: None, 6: "", 7: "two", 8: "É1 é1", 9: "pad " * 30_000 + long + " two words",
    }
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in texts.items()], DOCS)
    table = spark.createDataFrame([(i, t, 0) for i, t in items.items()] + [(None, "pad", 0)], ITEMS)
    result = found(benchmark_overlaps(docs, table))
    assert result == expected(texts, items)
    assert result[2][2] == ["b"] and result[3][2] == [] and result[4] == (3, 2, ["a", "f"])
    assert benchmark_overlaps(docs.limit(0), table).count() == 0
    assert {hit for _, hit, _ in found(benchmark_overlaps(docs, table.limit(0))).values()} == {0}
