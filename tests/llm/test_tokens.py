"""Token counts, encodings and token files against the tokenizers library."""
from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourglass.llm.bpe import encode_and_decode, pair_index_encoder
from hourglass.llm.token_counts import count_by_chunks, token_counts
from hourglass.llm.token_files import pack, read_token_files, unpack, write_token_files
from hourglass.llm.tokenizer_words import vocabulary_text, word_encoder

WORDS, BYTES = vocabulary_text("word_bpe_49k.json"), vocabulary_text("byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, id string, n_tokens string, tokens int"
# Made-up texts that try the borders of words, cases, scripts and special tokens.
ODD = [
    None, "", " ", "\n\n", "a", "It's  THE end's\t", "don'T can'LL", "x\x1cy \x1f!!\x85z", "ÀÉÎ ½²µ ªº ß ÿ×÷", "1234 5.6e-7",
    "été İstanbul ǅ ŉ ﬁ Ω", "日本語のテキスト、です。 한국어", "👩‍👩‍👧 🙂🙂", "<|endoftext|> a<|startoftext|>b <|endoftext|",
    "  　x​y", "à ̀b", "\u0000\u0001", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "- -- --- ...!?", "   lead and trail   ",
]
TEXT = st.text(st.sampled_from("aAbé'sSt0²½ \n\t\x1c\x85 ́ İ日🙂!._-<|>ŉ") | st.characters(exclude_categories=["Cs"]), max_size=40)



@pytest.fixture(scope="module")
def docs(spark, sf_small):
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect()
    rows = [(r[0], r[1], "", "", 0) for r in table] + [(-1 - i, t, "", "", 0) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


def test_counts(spark, docs):
    tokenizer, texts = Tokenizer.from_str(WORDS), dict(docs.select("doc_id", "text").collect())
    for huge in (1 << 16, 1):
        result = {r[0]: (r[1], r[2]) for r in token_counts(docs, WORDS, huge=huge).collect()}
        assert result == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts.items()}


def test_chunks_splice_at_any_size():
    tokenizer, random_ = Tokenizer.from_str(WORDS), random.Random(3)
    texts = ["".join(random_.choice(["word", " ", "'s", "!!", "\x1c", "é", "\n", "longer ", "<|endoftext|>"]) for _ in range(400)) for _ in range(40)]
    for text in [*texts, "unbroken" * 300, " " * 900, "unbroken" * 100 + " and then words" * 50]:
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert [count_by_chunks(tokenizer, text, c, o) for c, o in ((64, 8), (97, 30), (5000, 10))] == [whole] * 3


def test_encodes_and_decodes_as_the_library(docs):
    tokenizer, texts = Tokenizer.from_str(WORDS), dict(docs.select("doc_id", "text").collect())
    for row in encode_and_decode(docs, WORDS).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4))
def test_any_text_encodes_as_the_library_does(texts):
    for encoder in (pair_index_encoder(WORDS), word_encoder(WORDS), word_encoder(BYTES)):
        expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_encoders_remember_a_bounded_number_of_words():
    encoder = pair_index_encoder(WORDS)
    for first in (0, 150_000):  # made-up words
        texts = [" ".join(f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(first, first + 150_000))]
        assert encoder.encode(texts) == word_encoder(WORDS).encode(texts)
        assert len(encoder.pieces) + len(encoder.words) <= 100_000


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**20) | st.integers(0, 2**64 - 1), max_size=60), st.integers(1, 70))
def test_packed_ids_come_back(ids, times):
    values = np.array(ids * times, np.uint64)
    assert np.array_equal(unpack(*pack(values), len(values)), values)


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path):
    path, tokenizer = str(tmp_path / "files"), Tokenizer.from_str(BYTES)
    write_token_files(docs, path, BYTES, end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: (r["part"], r["position"]))
    texts = dict(docs.select("doc_id", "text").collect())
    assert [r["id"] for r in rows] == sorted(texts)
    at: dict[int, int] = {}
    for row in rows:
        ids = [*tokenizer.encode(texts[row["id"]] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        assert row["position"] == at.get(row["part"], 0)
        at[row["part"]] = row["position"] + len(ids)


def test_no_documents(spark, docs, tmp_path):
    assert token_counts(docs.limit(0), WORDS).count() == encode_and_decode(docs.limit(0), WORDS).count() == 0
    write_token_files(docs.limit(0), str(tmp_path / "none"), BYTES, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
