"""Alignment of the tokens of two vocabularies over a corpus, counted on document bitmaps.

Where a token of both vocabularies ends at the same byte, the two are linked.  For each
pair of linked ids an inverted bitmap names the documents that hold it; further bitmaps,
the multiplicity planes, hold the binary digits of how often a document repeats the pair.
Bitmaps of different blocks of documents hold different documents, so their union is a
set of rows, and the population counts of a pair's bitmaps add up to its documents and,
weighted by digit, to its links.  The same bitmaps then return every pair's count to the
documents.

No token of either vocabulary crosses a space behind other text, so long texts are cut at
such spaces, and texts are aligned many at a time as arrays of token ends.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import saved
from hourglass.llm.tokenizer_words import SPACES, WordEncoder, byte_symbols
from hourglass.operators.joins import join_lookup

#: Documents of a block; a bitmap has as many bits.
BLOCK_DOCUMENTS = 1 << 16
#: Characters after which a block is closed.
BLOCK_CHARACTERS = 8_000_000
#: Bytes of a full bitmap.  A smaller set is kept as a sorted list of 16-bit places.
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
#: Characters that are aligned together.
PORTION = 1_000_000

_BREAK = re.compile(f"(?<=[^{SPACES}]) ")


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class _Vocabulary:
    """The bytes of every token by id."""

    def __init__(self, tokens: dict[int, bytes]):
        if any(_BREAK.search(token.decode(errors="ignore")) for token in tokens.values()):
            raise ValueError("a vocabulary has tokens that cross a space behind other text")
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes, self.bytes = np.array([len(token) for token in table]), pa.array(table, pa.large_binary())

    def keeps(self, ids: np.ndarray, texts: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Which texts, of so many tokens each, the tokens spell byte for byte."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        spelt = memoryview(self.bytes.take(pa.array(ids)).buffers()[2] or b"")
        return np.array([bytes(spelt[a:b]) == text for a, b, text in zip(ends, ends[1:], texts)])


class Aligner:
    """Encodes texts with both vocabularies and links the tokens that end together."""

    def __init__(self, vocabulary: str, model: bytes):
        self.encoder = WordEncoder(vocabulary)
        if not self.encoder.spaced:
            raise ValueError("the first vocabulary must be byte-level and keep white space")
        self.encoder.special = {}  # their strings are plain text here
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        symbols = {symbol: byte for byte, symbol in byte_symbols().items()}
        tokens = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.first = _Vocabulary({i: bytes(map(symbols.__getitem__, token)) for token, i in tokens.items() if symbols.keys() >= set(token)})
        self.second = _Vocabulary({i: self._piece_bytes(i) for i in range(self.pieces.vocab_size())})
        ids = range(max(len(self.first.sizes), len(self.second.sizes)))
        self.written = pa.array([f"{i}{sign}" for i in ids for sign in ",|;"], pa.large_string())

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[memoryview | None]]:
        """For each text with a space before it: its tokens of both kinds, its links and its groups as text.

        Links come as one array of ``a << 32 | b``, in the order of the texts.  A text whose bytes
        a vocabulary changes has none of them, and None for its groups.
        """
        encoded, spaced = self.encoder.encode([" " + text for text in texts]), [b" " + text.encode() for text in texts]
        first, n_a = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64), np.array([len(ids) // 4 for ids in encoded])
        encoded = self.pieces.encode(texts, num_threads=1)
        n_b = np.array([len(ids) for ids in encoded])
        second = np.fromiter(itertools.chain.from_iterable(encoded), np.int64, n_b.sum())
        kept = self.first.keeps(first, spaced, n_a) & self.second.keeps(second, spaced, n_b)
        first, second = first[np.repeat(kept, n_a)], second[np.repeat(kept, n_b)]
        n_a, n_b = n_a * kept, n_b * kept

        ends_a, ends_b = np.cumsum(self.first.sizes[first]), np.cumsum(self.second.sizes[second])
        ends = np.zeros((2, (ends_a[-1] if len(ends_a) else 0) + 1), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        last_a, last_b = ends[1, ends_a], ends[0, ends_b]  # of their group
        links = first[last_a] << 32 | second[last_b]
        n_links = np.bincount(np.repeat(np.arange(len(texts)), n_a)[last_a], minlength=len(texts))

        # A group's tokens of the first kind are written before those of the second.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        through_a = np.cumsum(np.bincount(group_a, minlength=len(links)))
        before_b = np.cumsum(np.bincount(group_b, minlength=len(links))) - np.bincount(group_b, minlength=len(links))
        written = np.empty(len(first) + len(second), np.int64)
        written[np.arange(len(first)) + before_b[group_a]] = 3 * first + last_a
        written[np.arange(len(second)) + through_a[group_b]] = 3 * second + 2 * last_b
        text = self.written.take(pa.array(written))
        offsets = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        data = memoryview(text.buffers()[2] or b"")
        return n_a, n_b, n_links, links, [data[a : b - 1] if k else None for k, a, b in zip(kept, offsets, offsets[1:])]


@functools.lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def _portions(text: str) -> Iterator[str]:
    """``text`` in parts that end before a space behind other text; that space is left out."""
    begin = 0
    while len(text) - begin > PORTION:
        found = _BREAK.search(text, begin + PORTION)
        if not found or found.end() == len(text):
            break
        yield text[begin : found.start()]
        begin = found.end()
    yield text[begin:]


def _containers(places: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One set of documents per entry of ``counts``, its places taken from ``places`` in turn."""
    dense = counts * 2 >= BITMAP_BYTES
    sizes = np.where(dense, BITMAP_BYTES // 2, counts)
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint16)
    firsts = np.cumsum(counts) - counts
    out[np.repeat(~dense, sizes)] = places[np.repeat(~dense, counts)]
    for i in np.flatnonzero(dense).tolist():
        bits = np.zeros(BLOCK_DOCUMENTS, bool)
        bits[places[firsts[i] : firsts[i] + counts[i]]] = True
        out[ends[i] - sizes[i] : ends[i]] = np.packbits(bits, bitorder="little").view(np.uint16)
    offsets = np.concatenate([[0], ends * 2]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _places(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all sets in turn, and how many each has."""
    parts = [np.frombuffer(s.as_buffer(), np.uint16) for s in sets]
    parts = [np.flatnonzero(np.unpackbits(p.view(np.uint8), bitorder="little")) if p.nbytes == BITMAP_BYTES else p for p in parts]
    return np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64), np.array([len(p) for p in parts], np.int64)


class _Block:
    """Documents on their way into bitmaps."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.ids, self.totals, self.digests = aligner, [], [], []
        self.changed, self.links, self.places = set(), [], []
        self.waiting, self.characters, self.aligned = [], 0, 0

    def add(self, id_, text: str | None) -> None:
        for portion in _portions(text) if text else ():
            self.waiting.append((len(self.ids), portion))
            self.characters += len(portion)
            if self.characters - self.aligned >= PORTION:
                self.align()
        self.ids.append(id_)

    def align(self) -> None:
        missing = max([place + 1 for place, _ in self.waiting[-1:]] + [len(self.ids)]) - len(self.totals)
        self.totals += [np.zeros(3, np.int64) for _ in range(missing)]
        self.digests += [None] * missing
        self.aligned = self.characters
        if not self.waiting:
            return
        places = [place for place, _ in self.waiting]
        n_a, n_b, n_links, links, groups = self.aligner.align([text for _, text in self.waiting])
        for place, counts, written in zip(places, np.stack([n_a, n_b, n_links], axis=1), groups):
            if written is None:
                self.changed.add(place)
                continue
            self.totals[place] += counts
            if self.digests[place] is None:
                self.digests[place] = hashlib.sha256()
            else:
                self.digests[place].update(b";")
            self.digests[place].update(written)
        self.links.append(links)
        self.places.append(np.repeat(np.array(places, np.uint16), n_links))
        self.waiting = []

    def full(self) -> bool:
        return len(self.ids) == BLOCK_DOCUMENTS or self.characters >= BLOCK_CHARACTERS

    def documents(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        self.align()
        n = len(self.ids)
        for place in self.changed:
            self.totals[place][:], self.digests[place] = 0, None
        counts = np.stack(self.totals)[:, [0, 1, 2, 2]].T
        digests = [digest.hexdigest() if digest else "" for digest in self.digests]
        columns = [pa.array(np.full(n, number)), pa.array(np.arange(n, dtype=np.int32)), pa.array(self.ids, id_type)]
        columns += [*map(pa.array, counts), pa.array(digests, pa.string())]
        columns += [pa.nulls(n, t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary()))]
        return pa.record_batch(columns, _names())

    def bitmaps(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        """A row per pair: the documents that hold it, and the digits of how often they repeat it."""
        pairs, places = np.concatenate([np.zeros(0, np.int64), *self.links]), np.concatenate([np.zeros(0, np.uint16), *self.places])
        if self.changed:
            kept = ~np.isin(places, list(self.changed))
            pairs, places = pairs[kept], places[kept]
        order = np.argsort(pairs, kind="stable")  # the places of a pair stay in order
        pairs, places = pairs[order], places[order]
        fresh = np.flatnonzero(np.concatenate([[len(pairs) > 0], (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1])])[: len(pairs)])
        more = np.diff(np.append(fresh, len(pairs))) - 1
        pairs, which, held = np.unique(pairs[fresh], return_inverse=True, return_counts=True)
        places = places[fresh]
        most = np.zeros(len(pairs), np.int64)
        np.maximum.at(most, which, more)
        planes = np.ceil(np.log2(most + 1)).astype(np.int64)  # binary digits of the largest count
        starts = np.concatenate([[0], np.cumsum(planes)])
        digits = [(starts[which[on]] + d, places[on]) for d in range(int(planes.max(initial=0))) for on in [more >> d & 1 > 0]]
        plane = np.concatenate([np.zeros(0, np.int64), *(p for p, _ in digits)])
        inside = np.concatenate([np.zeros(0, np.uint16), *(p for _, p in digits)])[np.argsort(plane, kind="stable")]
        sets = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), _containers(inside, np.bincount(plane, minlength=starts[-1])))
        n = len(pairs)
        columns = [pa.array([number] * n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, id_type)]
        columns += [pa.nulls(n, pa.int64())] * 4 + [pa.nulls(n, pa.string())]
        columns += [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32))]
        return pa.record_batch([*columns, _containers(places, held), sets], _names())


def _names() -> list[str]:
    return ["block", "place", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "documents", "planes"]


def _indexer(vocabulary: str, model: bytes):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model)
        block, number, id_type = _Block(aligner), TaskContext.get().partitionId() << 32, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(id_, text.as_py())
                if block.full():
                    yield block.documents(number, id_type)
                    yield block.bitmaps(number, id_type)
                    block, number = _Block(aligner), number + 1
        if block.ids:
            yield block.documents(number, id_type)
            yield block.bitmaps(number, id_type)

    return index


def _size(documents: Column) -> Column:
    """How many documents a set holds."""
    full = F.length(documents) == BITMAP_BYTES
    return F.when(full, F.bitmap_count(documents)).otherwise((F.length(documents) / 2).cast("bigint"))


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """``(a, b, documents, links)``: in how many documents each pair is linked, and how often in all."""
    digits = F.transform("planes", lambda plane, digit: _size(plane) * F.pow(F.lit(2.0), digit).cast("bigint"))
    repeats = F.aggregate(digits, F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = bitmaps.select("a", "b", _size(F.col("documents")).alias("documents"), repeats.alias("repeats"))
    return sizes.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum(F.col("documents") + F.col("repeats")).alias("links"))


def _return_scores(block: pa.Table) -> pa.Table:
    """Sums up, for the documents of one block, the counts of the pairs that they hold."""
    count, best = block["links"].to_numpy(), block["best"].to_numpy(zero_copy_only=False)
    n_best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)

    def add(sets: pa.Array, pairs: np.ndarray, times: np.ndarray) -> None:
        places, sizes = _places(sets)
        np.add.at(total, places, np.repeat(count[pairs] * times, sizes))
        np.add.at(n_best, places, np.repeat(best[pairs] * times, sizes))

    add(block["documents"].combine_chunks(), np.arange(len(count)), np.ones(len(count), np.int64))
    planes = block["planes"].combine_chunks()
    lengths = planes.value_lengths().to_numpy()
    digits = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    add(planes.flatten(), np.repeat(np.arange(len(count)), lengths), 1 << digits)
    held = np.flatnonzero(total)
    columns = [pa.array([block["block"][0].as_py()] * len(held), pa.int64()), pa.array(held.astype(np.int32))]
    return pa.table([*columns, pa.array(n_best[held]), pa.array(total[held])], ["block", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies meet in every text, and how usual its links are in the corpus.

    ``vocabulary`` is the JSON text of a byte-level ``tokenizers`` vocabulary (A), ``model``
    a sentencepiece model (B).  A space is put before each text; strings of special tokens
    are plain text.  Tokens are linked where their last bytes are the same.

    Columns: ``n_a`` and ``n_b`` tokens, ``n_groups`` that the common ends cut them into,
    ``n_links``, ``n_best`` links whose pair is the most frequent one of its B id (ties
    included), ``count_sum`` of the corpus-wide counts of all links, and ``groups_sha256`` of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    One row comes back per input row, repeated and null ids included.  A null or empty text,
    and one whose bytes a vocabulary doesn't keep, has no tokens: zeros and an empty digest.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        f"block bigint, place int, id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, a int, b int, documents binary, planes array<binary>"
    )
    index = saved(rows.mapInArrow(_indexer(vocabulary, model), schema), "token-alignment")
    bitmaps = index.filter("a is not null").select("block", "a", "b", "documents", "planes")
    counts = saved(pair_counts(bitmaps).select("a", "b", "links"), "token-alignment")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    counts = counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))
    scores = (
        join_lookup(bitmaps, counts, ["a", "b"])
        .groupBy("block")
        .applyInArrow(_return_scores, "block bigint, place int, n_best bigint, count_sum bigint")
    )
    own = index.filter("place is not null").drop("a", "b", "documents", "planes")
    return own.join(scores, ["block", "place"], "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0).cast("bigint")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("bigint")).alias("count_sum"),
        "groups_sha256",
    )
