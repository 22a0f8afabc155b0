"""Removal of repeated strings against a dictionary of all strings."""
from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourglass.llm import repeated_strings
from hourglass.llm.repeated_strings import drop_repeated_strings, suffix_places

SCHEMA = "doc_id bigint, text string, id string, row string, tag string"


def expected(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for key in sorted(texts):
        text = (texts[key] or "").encode()
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            string = text[i : i + length]
            if string in seen:
                gone[i + 1 : i + length + 1] = True
            seen.add(string)
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        out[key] = len(text), len(text) - len(kept), int(np.count_nonzero(gone[1:] & ~gone[:-1])), kept
    return out


def found(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


@pytest.mark.parametrize("block", [1 << 23, 1 << 14])
def test_equals_a_dictionary_of_all_strings(spark, sf_small, monkeypatch, block):
    monkeypatch.setattr(repeated_strings, "BLOCK", block)
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in table.select("doc_id", "text").collect()}
    assert found(drop_repeated_strings(table.repartition(5))) == expected(texts, 100)


def test_odd_texts(spark):
    """Made-up texts: absent, short, periodic, repeated, and with passages at their edges."""
    passage = "".join(f"{i * i} é" for i in range(40))
    parts = [None, "", "a" * 31, "a" * 500, "ab" * 300, "a" * 100, passage, passage[:50] + "x" + passage[50:], "x" + passage, passage + passage, passage[3:]]
    texts = dict(enumerate(parts * 2))
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in texts.items()], SCHEMA)
    for length in (32, 100):
        assert found(drop_repeated_strings(docs.repartition(4), length)) == expected(texts, length)
    twins = spark.createDataFrame([(1, passage, "", "", ""), (1, passage, "", "", ""), (None, passage, "", "", "")], SCHEMA)
    assert sorted((r["doc_id"] is None, r["n_removed"]) for r in drop_repeated_strings(twins).collect()) == [(False, 0)] * 2 + [(True, len(passage.encode()))]
    assert drop_repeated_strings(docs.limit(0)).count() == 0


def test_only_grams_that_would_fill_a_bucket_are_frequent(spark):
    """Made-up texts: a phrase in all of them, first few and then many."""
    phrase = "a phrase of several words"
    for n, frequent in ((1_000, 0), (20_000, len(phrase) - repeated_strings.GRAM + 1)):
        texts = spark.range(0, n, 1, 50).selectExpr(f"concat(md5(cast(id as string)), '{phrase}') as text")
        assert np.count_nonzero(repeated_strings._frequent_cells(texts, n * (32 + len(phrase)))) == frequent


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"aaaaaaaaaaaa", b"ab" * 9, b"\xff", b"\x00"]), min_size=1, max_size=60), st.integers(8, 40))
def test_suffixes_are_in_order(parts, depth):
    data = np.frombuffer(b"".join(parts) + bytes(depth), np.uint8)
    starts = np.random.default_rng(len(data)).permutation(len(data) - depth + 1)
    strings = [data[s : s + depth].tobytes() for s in starts]
    in_order = sorted(strings)
    assert suffix_places(data, starts, depth).tolist() == [in_order.index(string) for string in strings]
