"""Files of token ids in word-aligned coding.

Ids are packed by Simple-8b (Anh and Moffat, 2010): the upper four bits of each 64-bit
word select how many ids of how many bits the other sixty hold.  An id of more bits is
kept in a list of its own, which the word points to.  Blocks of a fixed number of ids
begin at known words, so that any block can be read alone and all of them at once.

A file is a run of segments, each a header, the document ids and lengths, the first
word of every block, the packed words and the oversized ids, all in 8-byte units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.binary_files import read_binary, write_binary
from hourglass.llm.tokenizer_words import in_portions, word_encoder

BLOCK = 1024
_AT_ONCE = 256 * BLOCK  # ids packed together, so that they stay in the processor's cache
#: Ids per word and bits per id, by selector; selector 0 points to an oversized id.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_SEPARATOR = "segment\n"
_MAGIC = np.frombuffer(b"S8B-IDS1", np.int64)[0]
_NO_ID = np.iinfo(np.int64).min


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words, the first word of each block, and the oversized ids of unsigned integers."""
    words, starts, oversized, known = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for first in range(0, len(ids), _AT_ONCE):
        packed, block_words, large = _pack_blocks(ids[first : first + _AT_ONCE], sum(map(len, oversized)))
        words.append(packed)
        starts.append(block_words + known)
        oversized.append(large)
        known += len(packed)
    return np.concatenate(words), np.concatenate(starts), np.concatenate(oversized)


def _pack_blocks(ids: np.ndarray, known_oversized: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = -(-len(ids) // BLOCK)
    width = BLOCK + int(COUNTS.max())  # zeros behind each block fill its last word
    values = np.zeros((blocks, width), np.uint64)
    for_all = np.zeros(blocks * BLOCK, np.uint64)
    for_all[: len(ids)] = ids
    values[:, :BLOCK] = for_all.reshape(blocks, BLOCK)
    oversized = ids[:0].astype(np.uint64)
    large = values >> np.uint64(60) != 0 if ids.dtype.itemsize > 4 else None
    if large is not None and large.any():
        oversized = values[large]
        values[large] = np.arange(len(oversized), dtype=np.uint64) + np.uint64(known_oversized)

    # How many selectors' bits an id exceeds, then the most of that among the next 2, 3, ... ids.
    excess = np.zeros(values.shape, np.uint8)
    for bits in BITS[1:-1].tolist():
        excess += values >= np.uint64(1 << bits)
    if len(oversized):
        excess[large] = len(BITS)
    most = {1: excess}
    for count in sorted(set(COUNTS.tolist()) - {1}):
        half = max(c for c in most if 2 * c >= count)
        most[count] = most[half].copy()
        np.maximum(most[half][:, : half - count], most[half][:, count - half :], out=most[count][:, : half - count])
    chosen = np.full(values.shape, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, 0, -1):
        np.putmask(chosen, most[int(COUNTS[selector])] < selector, selector)
    if len(oversized):
        chosen[large] = 0

    # All blocks are walked at once, a word per step.
    chosen, values = chosen.ravel(), values.ravel()
    starts = np.arange(blocks) * width
    at, ends, words = starts, starts + BLOCK, []
    if len(ends):
        ends[-1] = starts[-1] + len(ids) - (blocks - 1) * BLOCK
    while len(at):
        words.append(at)
        at = at + COUNTS[chosen[at]]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    first = np.sort(np.concatenate(words)) if words else starts
    packed = np.zeros(len(first), np.uint64)
    for selector in range(len(COUNTS)):
        own = np.flatnonzero(chosen[first] == selector)
        word = np.full(len(own), selector << 60, np.uint64)
        for k in range(int(COUNTS[selector]) if len(own) else 0):
            word |= values[first[own] + k] << np.uint64(k * int(BITS[selector]))
        packed[own] = word
    return packed, np.searchsorted(first, starts), oversized


def unpack(packed: np.ndarray, block_words: np.ndarray, oversized: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of whole blocks."""
    selectors = (packed >> np.uint64(60)).astype(np.int8)
    counts = COUNTS[selectors]
    # Each block's last word may have room to spare, so places are counted from the block's first id.
    before = np.cumsum(counts) - counts
    sizes = np.diff(np.append(block_words, len(packed)))
    blocks = np.repeat(np.arange(len(block_words)), sizes)
    places = before - before[block_words][blocks] + blocks * BLOCK if len(packed) else before
    limits = np.minimum((blocks + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for selector in range(len(COUNTS)):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(int(COUNTS[selector]) if len(own) else 0):
            own = own[places[own] + k < limits[own]]
            value = (packed[own] >> np.uint64(k * int(BITS[selector]))) & mask
            out[places[own] + k] = value if selector else oversized[value.astype(np.int64)]
    return out


def segment(doc_ids: list[int | None], tokens: list[bytes]) -> bytes:
    """The bytes of one segment; ``tokens`` are little-endian unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(tokens), "<u4")
    packed, block_words, oversized = pack(ids)
    docs = np.array([_NO_ID if i is None else i for i in doc_ids], np.int64)
    lengths = np.array([len(t) // 4 for t in tokens], np.int64)
    header = np.array([_MAGIC, len(docs), len(ids), len(block_words), len(packed), len(oversized)], np.int64)
    return b"".join(a.astype(a.dtype.newbyteorder("<")).tobytes() for a in (header, docs, lengths, block_words, packed, oversized))


def segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths in tokens and all token ids of each segment of a file."""
    units, at = np.frombuffer(content, "<i8"), 0
    while at < len(units):
        magic, docs, n, *sizes = units[at : at + 6].tolist()
        if magic != _MAGIC:
            raise ValueError("not a segment of token ids")
        at += 6
        parts = []
        for size in (docs, docs, *sizes):
            parts.append(units[at : at + size])
            at += size
        doc_ids, lengths, block_words, packed, oversized = parts
        yield doc_ids, lengths, unpack(packed.view("<u8"), block_words, oversized.view("<u8"), n)
        at += 1  # the separator


def _packer(vocabulary: str, end_id: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), int(end_id).to_bytes(4, "little")
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for part in in_portions(list(map(len, texts)), 4_000_000):
                data = segment(ids[part], [tokens + end for tokens in encoder.encode(texts[part])])
                yield pa.record_batch([pa.array([data], pa.binary())], ["segment"])

    return packed


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encodes every text, ends it with ``end_id`` and writes the ids to the new folder ``path``.

    Documents are written in ascending order of their integer ids, over files in the
    order of their names; those without an id come first, and rows that repeat an id
    in the order of their texts' hashes.  A null text counts as the empty one.
    ``vocabulary`` is the JSON text of a ``tokenizers`` vocabulary.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text"))
    write_binary(rows.mapInArrow(_packer(vocabulary, end_id), "segment binary"), path, _SEPARATOR)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            passed = 0
            for doc_ids, lengths, tokens in segments(content.as_py()):
                ends = np.cumsum(lengths)
                data, bounds = tokens.astype("<u4").tobytes(), (np.append(0, ends) * 4).tolist()
                own = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(own), part)),
                        pa.array(doc_ids, mask=doc_ids == _NO_ID),
                        pa.array(ends - lengths + passed),
                        pa.array(lengths),
                        pa.array(own, pa.binary()),
                    ],
                    ["part", "id", "position", "n_tokens", "tokens"],
                )
                passed += int(lengths.sum())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(part, id, position, n_tokens, tokens)`` of every document in the files of ``path``.

    ``position`` is the document's first token in its file, number ``part``, and
    ``tokens`` holds little-endian unsigned 32-bit ids.
    """
    schema = "part bigint, id bigint, position bigint, n_tokens bigint, tokens binary"
    return read_binary(spark, path).mapInArrow(_read, schema)
