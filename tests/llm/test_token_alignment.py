"""Aligned tokens against whole texts encoded by both libraries."""
from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hourglass.llm import token_alignment
from hourglass.llm.token_alignment import align_tokens, pair_counts, piece_model
from hourglass.llm.tokenizer_words import byte_symbols, vocabulary_text

VOCABULARY, MODEL = vocabulary_text("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")
TOKENIZER, PIECES = Tokenizer.from_str(VOCABULARY), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
TOKENIZER.encode_special_tokens = True
SYMBOLS = {symbol: byte for byte, symbol in byte_symbols().items()}
SCHEMA = "doc_id bigint, text string, id string, block string, a int, place string"
# Made-up texts that try white space, scripts, special tokens and characters that a vocabulary changes.
ODD = [
    None, "", " ", "  ", "a", "a ", "a  ", " a", "  two  spaces ", "a\n b\n  c\t d", "\r\n", "x\xa0 y 　z", "a▁b", "▁",
    "<|endoftext|> <s> </s> <unk>", "日本語のテキスト、です。 한국어", "👩‍👩‍👧 🙂🙂", "It's  don't", "\x1c x \x1f!!\x85 z", "été ﬁ ½", "\u0000 \u0001",
    "unbroken" * 40, "same same same same same same same same same", "=" * 300,
]


def tokens(text: str | None) -> tuple[list, list]:
    """Both encodings of a whole text as (id, bytes), or nothing if a vocabulary changes the text."""
    a = TOKENIZER.encode(" " + (text or ""), add_special_tokens=False)
    first = [(i, bytes(SYMBOLS[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
    second = []
    for i in PIECES.encode(text or ""):
        piece = PIECES.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if PIECES.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + (text or "")).encode()
    kept = text and b"".join(t for _, t in first) == whole == b"".join(t for _, t in second)
    return (first, second) if kept else ([], [])


def ends(encoded: list) -> list[int]:
    total, out = 0, []
    for _, token in encoded:
        total += len(token)
        out.append(total)
    return out


def expected(texts: dict) -> dict:
    rows, counts = {}, Counter()
    for key, text in texts.items():
        first, second = tokens(text)
        by_end = dict(zip(ends(second), second))
        links = [(a[0], by_end[e][0]) for e, a in zip(ends(first), first) if e in by_end]
        groups, ours, theirs = [], [], list(zip(ends(second), second))
        for e, a in zip(ends(first), first):
            ours.append(a[0])
            if e in by_end:
                groups.append(",".join(map(str, ours)) + "|" + ",".join(str(t[0]) for end, t in theirs if end <= e))
                theirs, ours = [(end, t) for end, t in theirs if end > e], []
        rows[key] = len(first), len(second), links, groups
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        key: (
            n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for key, (n_a, n_b, links, groups) in rows.items()
    }


@pytest.fixture(scope="module")
def texts(spark, sf_small) -> dict:
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect()
    return {r[0]: r[1] for r in table if len(r[1] or "") < 5000} | {-1 - i: t for i, t in enumerate(ODD)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "", "", 0, "") for i, t in texts.items()], SCHEMA)


def test_equals_whole_encodings(docs, texts):
    found = {r[0]: tuple(r)[1:] for r in align_tokens(docs.repartition(3), VOCABULARY, MODEL).collect()}
    assert found == expected(texts)


def test_repeated_ids_null_ids_and_no_documents(spark, docs):
    rows = [(1, "one text", "", "", 0, ""), (1, "one text", "", "", 0, ""), (None, "another one", "", "", 0, "")]
    found = align_tokens(spark.createDataFrame(rows, SCHEMA), VOCABULARY, MODEL).collect()
    assert sorted((r["doc_id"] is None, r["n_links"], r["count_sum"]) for r in found) == [(False, 2, 5)] * 2 + [(True, 2, 4)]
    assert align_tokens(docs.limit(0), VOCABULARY, MODEL).count() == 0


def test_bitmaps_count_documents_and_links(spark):
    """Six thousand documents of a block fill whole bitmaps, in all their digits."""
    block = token_alignment._Block(token_alignment.Aligner(VOCABULARY, MODEL))
    for i in range(6000):
        block.add(i, "the" + " the" * (i % 6))
    assert block.documents(7, pa.int64()).num_rows == 6000
    bitmaps = pa.Table.from_batches([block.bitmaps(7, pa.int64())]).select(["a", "b", "documents", "planes"])
    assert [tuple(r)[2:] for r in pair_counts(spark.createDataFrame(bitmaps)).collect()] == [(6000, 21000)]


def test_long_texts_are_aligned_in_portions(texts, monkeypatch):
    long = [text for text in texts.values() if text] + ["ends with a break "]
    aligner = token_alignment.Aligner(VOCABULARY, MODEL)

    def result() -> list:
        block = token_alignment._Block(aligner)
        for i, text in enumerate(long):
            block.add(i, text)
        return [block.documents(0, pa.int64()).to_pylist(), block.bitmaps(0, pa.int64()).to_pylist()]

    whole = result()
    monkeypatch.setattr(token_alignment, "PORTION", 15)
    assert result() == whole
