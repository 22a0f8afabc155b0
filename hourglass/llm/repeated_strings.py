"""Removal of long byte strings that the corpus already holds, by sorting suffixes.

Suffixes are sorted to the length that counts as a repeat, deep-shallow: a multikey sort,
up to eight bytes at a time, separates most of them at once; what still agrees is ordered by
blind tries, which compare each suffix with one leader and branch only where they differ.
Suffixes that end up equal are repeats of the earliest among them.

A corpus is sorted in two steps.  Each task first sorts blocks of its own documents, so of
strings that are everywhere only one copy a block goes on.  The rest is dealt to buckets by
the least hash of the short grams in a string, which equal strings share; neighbouring
strings mostly share it too, and travel as one piece of text.  Frequent grams are passed
over for this, so that a common phrase in changing company doesn't fill one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import saved
from hourglass.llm.words import mixed

GRAM = 12
#: Bytes that the multikey sort compares.
SHALLOW = 16
#: Bytes of text that a task sorts together.
BLOCK = 3 << 21
#: Bytes of text that a bucket holds, about.
BUCKET = 1 << 23
#: Grams are counted by the first bits of their hashes.
CELL_BITS = 22
#: Grams are frequent if their cell holds this share of all places, so there are at most 2^18 of them.
FREQUENT = 2.0**-18
#: The strings of a gram with fewer places fill at most about an eighth of a bucket, so it may name one.
FREQUENT_PLACES = 1 << 13
_AT_ONCE = 1 << 13
_SLAB = 1 << 18
_RUN = np.dtype([("row", "<i4"), ("begin", "<i8"), ("strings", "<i4"), ("key", "<u4")])


def _split(members: np.ndarray, group: np.ndarray, key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts each group by ``key``, a number of so many bits: members, their new groups, and the order taken.

    A group is named by the place of its first member in the final order.  Groups come in
    order, so their numbers and the keys are sorted as one number.
    """
    opens = np.concatenate([[True], group[1:] != group[:-1]])
    number, first = np.cumsum(opens) - 1, np.flatnonzero(opens)
    if len(first) > 1:
        key = number.astype(np.uint64) << np.uint64(bits) | key
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    name = group[start] + start - first[number[start]]
    return members[order], np.repeat(name, np.diff(start, append=len(key))), order


def _tied(group: np.ndarray) -> np.ndarray:
    """Which members share their group; groups lie together."""
    same = group[1:] == group[:-1]
    return np.concatenate([same, [False]]) | np.concatenate([[False], same])


def suffix_places(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The places of the suffixes at ``starts`` when sorted by their first ``depth`` bytes.

    Equal ones share the first of their places.  Each suffix must have ``depth`` bytes.
    """
    places = np.zeros(len(starts), np.int64)
    members, group = np.arange(len(starts)), places
    shallow = 0
    while len(members) and shallow < SHALLOW and shallow + 8 <= depth:
        word = np.ascontiguousarray(sliding_window_view(data, 8)[starts[members] + shallow]).view(">u8").ravel().astype(np.uint64)
        taken = (64 - int(np.count_nonzero(group[1:] != group[:-1])).bit_length()) // 8  # bytes that fit beside the group's number
        members, group, _ = _split(members, group, word >> np.uint64(64 - 8 * taken), 8 * taken)
        shallow += taken
        places[members] = group
        tied = _tied(group)
        members, group = members[tied], group[tied]
    if depth == shallow:
        members = members[:0]
    rest = sliding_window_view(data, depth - shallow) if len(members) else None
    while len(members):
        opens = np.concatenate([[True], group[1:] != group[:-1]])
        leader = members[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        differs, byte, above = (np.zeros(len(members), np.int64) for _ in range(3))
        for i in range(0, len(members), _AT_ONCE):
            part = slice(i, i + _AT_ONCE)
            own, its = rest[starts[members[part]] + shallow], rest[starts[leader[part]] + shallow]
            unlike = own != its
            at = unlike.argmax(axis=1)
            row = np.arange(len(own))
            found = unlike[row, at]
            differs[part] = np.where(found, at + 1, 0)
            byte[part] = np.where(found, own[row, at], 0)
            above[part] = np.where(found, np.where(own[row, at] > its[row, at], 1, -1), 0)
        # Below the leader the branches near the root come first, above it last.
        key = ((above + 1) * (2 * depth + 1) + depth - above * differs) * 256 + byte
        members, group, order = _split(members, group, key.astype(np.uint64), (768 * (2 * depth + 1)).bit_length())
        places[members] = group
        open_ = _tied(group) & (above[order] != 0)
        members, group = members[open_], group[open_]
    return places


def later_copies(data: np.ndarray, starts: np.ndarray, ages: np.ndarray, depth: int) -> np.ndarray:
    """Which of the strings of ``depth`` bytes at ``starts`` equal one of a smaller age."""
    places = suffix_places(data, starts, depth)
    first = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(first, places, ages)
    return ages > first[places]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``GRAM`` bytes at every place."""
    out = np.empty(max(0, len(data) - GRAM + 1), np.uint32)
    for first in range(0, len(out), _SLAB):
        part = np.concatenate([data[first : first + _SLAB + GRAM], np.zeros(8, np.uint8)])
        n = min(_SLAB, len(out) - first)
        words = np.ascontiguousarray(sliding_window_view(part, 8)[: n + GRAM - 8]).view(np.uint64).ravel()
        hashes = mixed(words[:n] * np.uint64(0x9E3779B97F4A7C15) + words[GRAM - 8 :])
        out[first : first + n] = hashes >> np.uint64(32)
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _expanded(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, so many of them."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _shared(keys: np.ndarray) -> np.ndarray:
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _runs(at: np.ndarray, *changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive places with equal ``changes`` begin in ``at``, and their lengths."""
    fresh = np.concatenate([[True], at[1:] != at[:-1] + 1])[: len(at)]
    for change in changes:
        fresh[1:] |= change[1:] != change[:-1]
    first = np.flatnonzero(fresh)
    return first, np.diff(np.append(first, len(at)))


def _frequent_cells(texts: DataFrame, size: int) -> np.ndarray:
    """A mark for every cell of gram hashes that holds the share ``FREQUENT`` and ``FREQUENT_PLACES`` of ``size`` places."""
    least = max(FREQUENT, FREQUENT_PLACES / max(1, size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                for i in range(0, len(data), BLOCK):
                    cells = _gram_hashes(data[i : i + BLOCK + GRAM - 1]) >> (32 - CELL_BITS)
                    np.add.at(held, cells, 1)
                    total += len(cells)
        found = np.flatnonzero(held >= max(2, least * total))
        yield pa.record_batch([pa.array(np.append(found, -1)), pa.array(np.append(held[found], total))], ["cell", "places"])

    cells = texts.mapInArrow(count, "cell bigint, places bigint").groupBy("cell").agg(F.sum("places").alias("places"))
    cells = saved(cells, "repeated-strings")
    total = F.sum(F.when(F.col("cell") < 0, F.col("places")))
    places = cells.agg(total.alias("total")).first()["total"] or 0
    marks = np.zeros(1 << CELL_BITS, bool)
    marks[cells.filter((F.col("cell") >= 0) & (F.col("places") >= max(2.0, least * places))).toArrow().column(0).to_numpy()] = True
    return marks


class _Sorter:
    """Finds the repeats inside blocks of documents and deals out what might repeat elsewhere."""

    def __init__(self, length: int, buckets: int, frequent: np.ndarray):
        self.length, self.buckets, self.frequent = length, buckets, frequent
        self.rows, self.size, self.blocks = [], 0, 0

    def add(self, id_, tag: int, text: bytes) -> Iterator[pa.RecordBatch]:
        for begin in range(0, max(1, len(text) - self.length + 1), BLOCK):
            part = text[begin : begin + BLOCK + self.length - 1]
            if len(part) >= self.length:
                self.rows.append((id_, tag, begin, part))
                self.size += len(part)
            if self.size >= BLOCK:
                yield self.block()

    def block(self) -> pa.RecordBatch:
        rows, self.rows, self.size = self.rows, [], 0
        self.blocks += 1
        ids, tags = pa.array([r[0] for r in rows], self.id_type), np.array([r[1] for r in rows], np.int32)
        begins, sizes = np.array([r[2] for r in rows]), np.array([len(r[3]) for r in rows])
        data = np.frombuffer(b"".join([r[3] for r in rows]), np.uint8)
        firsts = np.cumsum(sizes) - sizes
        ranks = _ranks(ids)

        def placed(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The row and the place in its text of every place in the block."""
            row = np.searchsorted(firsts, at, side="right") - 1
            return row, at - firsts[row] + begins[row]

        values = _gram_hashes(data).astype(np.uint64)
        values |= self.frequent[values >> np.uint64(32 - CELL_BITS)].astype(np.uint64) << np.uint64(32)
        values <<= np.uint64(31)
        values |= np.arange(len(values), dtype=np.uint64)
        values = _least(values, self.length - GRAM + 1)
        at = _expanded(firsts, sizes - self.length + 1).astype(np.int32)
        values = values[at]
        keys = (values >> np.uint64(31)).astype(np.uint32)
        first, counts = _runs(at, keys)
        # A gram that is the least at two places of a run may mean that the run repeats itself.
        doubtful = _shared(keys[first]) | ((values[first] ^ values[first + counts - 1]) & np.uint64(0x7FFFFFFF) > 0)
        del values
        tried = _expanded(first[doubtful], counts[doubtful])
        row, place = placed(at[tried])
        gone = np.zeros(len(at), bool)
        gone[tried] = later_copies(data, at[tried], (ranks[row] << 32) + place, self.length)
        del row, place, tried

        out = {}
        lost = np.flatnonzero(gone)
        if len(lost):
            i, n = _runs(at[lost])
            runs = np.zeros(len(i), _RUN)
            (runs["row"], runs["begin"]), runs["strings"] = placed(at[lost[i]]), n
            out[-1] = runs, b""
        left = np.flatnonzero(~gone)
        i, n = _runs(at[left], keys[left])
        runs, i = np.zeros(len(i), _RUN), left[i]
        (runs["row"], runs["begin"]), runs["strings"], runs["key"] = placed(at[i]), n, keys[i]
        bucket = runs["key"] % self.buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        text, spans = data.tobytes(), np.stack([at[i], at[i] + n + self.length - 1], axis=1)
        for part in np.split(order, cuts) if len(order) else ():
            out[int(bucket[part[0]])] = runs[part], b"".join([text[a:b] for a, b in spans[part].tolist()])
        return self._batch(out, ids, tags)

    def _batch(self, out: dict, ids: pa.Array, tags: np.ndarray) -> pa.RecordBatch:
        columns, pack = [[] for _ in range(5)], zstandard.ZstdCompressor(level=3).compress
        for bucket, (runs, text) in out.items():
            rows, runs["row"] = np.unique(runs["row"], return_inverse=True)
            packed = pack(b"".join([np.ascontiguousarray(runs[name]).tobytes() for name in _RUN.names]))
            own = [self.blocks % self.buckets if bucket < 0 else bucket, rows, tags[rows], packed, pack(text) if text else None]
            for column, value in zip(columns, own):
                column.append(value)
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(r) for r in columns[1]])]).astype(np.int32))
        rows, tags = (np.concatenate([np.zeros(0, np.int32), *c]) for c in columns[1:3])
        lists = [pa.ListArray.from_arrays(offsets, ids.take(pa.array(rows.astype(np.int64)))), pa.ListArray.from_arrays(offsets, pa.array(tags))]
        return pa.record_batch([pa.array(columns[0], pa.int64()), *lists, pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.binary())], _DEALT)


_DEALT = ["bucket", "ids", "tags", "runs", "text"]


def _ranks(ids: pa.Array) -> np.ndarray:
    """The place of each id among the distinct ones; null comes last."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)


def _dealer(length: int, buckets: int, frequent: np.ndarray):
    packed = np.packbits(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = _Sorter(length, buckets, np.unpackbits(packed).astype(bool))
        for batch in batches:
            sorter.id_type = batch.schema.field(0).type
            for id_, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                yield from sorter.add(id_, tag, text.as_py() or b"")
        if sorter.rows:
            yield sorter.block()

    return deal


def _resolver(length: int):
    def resolve(bucket: pa.Table) -> pa.Table:
        """The spans of a bucket's strings that equal earlier ones, and those that its rows bring along."""
        unpack = zstandard.ZstdDecompressor().decompress
        ids, tags = (bucket[name].combine_chunks().flatten() for name in ("ids", "tags"))
        offset, runs, texts = 0, [], []
        for rows, packed, text in zip(bucket["ids"], bucket["runs"], bucket["text"]):
            columns, at = unpack(packed.as_py()), 0
            own = np.zeros(len(columns) // _RUN.itemsize, [*_RUN.descr, ("known", "?")])
            for name in _RUN.names:
                own[name] = np.frombuffer(columns, _RUN[name], len(own), at)
                at += own[name].nbytes
            own["row"] += offset
            own["known"] = not text.is_valid
            offset += len(rows)
            runs.append(own)
            texts.append(unpack(text.as_py()) if text.is_valid else b"")
        runs = np.concatenate(runs)
        known, runs = runs[runs["known"]], runs[~runs["known"]]
        sizes = runs["strings"].astype(np.int64) + length - 1
        starts = np.cumsum(sizes) - sizes
        shared = _shared(runs["key"])
        runs, starts = runs[shared], starts[shared]
        counts = runs["strings"].astype(np.int64)
        at, own = _expanded(starts, counts), np.repeat(np.arange(len(runs)), counts)
        begins = _expanded(runs["begin"], counts)
        gone = np.flatnonzero(later_copies(np.frombuffer(b"".join(texts), np.uint8), at, (_ranks(ids)[runs["row"]][own] << 32) + begins, length))
        first, n = _runs(begins[gone], own[gone])
        rows = pa.array(np.concatenate([known["row"], runs["row"][own[gone[first]]]]).astype(np.int64))
        begin = np.concatenate([known["begin"], begins[gone[first]]])
        end = begin + np.concatenate([known["strings"], n]) + length - 1
        return pa.table([ids.take(rows), tags.take(rows), pa.array(begin), pa.array(end)], ["id", "tag", "begin", "end"])

    return resolve


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts travel to their spans compressed."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([pack(text.as_py() or b"") for text in batch.column(2)], pa.binary())
        yield pa.record_batch([*batch.columns[:2], texts], ["id", "tag", "text"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            text, kept, reach, runs = unpack(text.as_py()), [], 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                if begin > reach or not runs:
                    kept.append(text[reach:begin])
                    runs += 1
                reach = max(reach, end)
            kept = b"".join([*kept, text[reach:]])
            out.append((len(text), len(text) - len(kept), runs, kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])] if out else []
        if out:
            yield pa.record_batch([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: every text without the strings that occur earlier.

    A byte goes if a string of ``length`` bytes around it, in UTF-8, also starts earlier: in a
    text with a smaller id, or further ahead in the same one.  ``kept`` holds the other bytes,
    which may split characters, and ``n_spans`` counts the maximal runs that went.

    One row comes back per input row; a null text counts as the empty one.  Texts without an
    id come last and count as versions of one text, as do texts that share an id: of equal
    strings in them, those that start first stay.
    """
    if length < 32:
        raise ValueError("strings of fewer than 32 bytes are too common to be removed")
    text = F.col(text_col).cast("string").cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("tag"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // BUCKET  # strings travel in about three times their text
    dealt = rows.mapInArrow(
        _dealer(length, buckets, _frequent_cells(rows.select("text"), size)),
        f"bucket bigint, ids array<{id_type}>, tags array<int>, runs binary, text binary",
    )
    spans = dealt.groupBy("bucket").applyInArrow(_resolver(length), f"id {id_type}, tag int, begin bigint, end bigint")
    spans = spans.groupBy(F.struct("id", "tag").alias("row")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    texts = rows.mapInArrow(_pack, f"id {id_type}, tag int, text binary")
    cut = texts.withColumn("row", F.struct("id", "tag")).join(spans, "row", "left").select("id", "text", "spans")
    return cut.mapInArrow(_cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
