"""BPE encoding and decoding with an index of pair occurrences.

All new words of a batch are encoded together.  An index maps every pair of adjacent
symbols that the vocabulary can merge to all its places; the pairs are merged in the
order of their ranks, everywhere at once, and each merge enters the pairs that it makes
into the index.  So the work follows the number of distinct words and of active ranks,
not the length of the corpus.
"""

from __future__ import annotations

import functools
import heapq
import json
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tokenizer_words import WordEncoder, in_portions


class PairIndexEncoder(WordEncoder):
    """Encodes words by merging the pairs of all of them in the order of ranks."""

    #: New words cost little here, as they are encoded together, so fewer are worth their memory.
    remembered = 100_000

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        model = json.loads(vocabulary)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.size = max(self.ids.values()) + 2  # the last number stands for the end of a piece
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.ids[a] * self.size + self.ids[b] for a, b in merges], np.int64)
        self.left, self.right = keys // self.size, keys % self.size
        self.made = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        tokens = {i: t for t, i in self.ids.items()} | {struct.unpack("<I", i)[0]: t for t, i in self.special.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 if it is never merged."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], -1)

    def learn(self, parts: list[tuple[dict, list[str]]]) -> None:
        """Encodes all new pieces and words of some texts together."""
        pieces = list({p for known, own in parts if known is self.pieces for p in own if p not in known})
        words = list({w for known, own in parts if known is self.words for w in own if w not in known})
        symbols, cuts = [self.symbols(piece) for piece in pieces], [self.cut(word) for word in words]
        distinct = list({*symbols, *(piece for cut in cuts for piece in cut)})
        encoded = dict(zip(distinct, self.encode_pieces(distinct)))
        self.pieces.update(zip(pieces, map(encoded.__getitem__, symbols)))
        self.words.update((word, b"".join(map(encoded.__getitem__, cut))) for word, cut in zip(words, cuts))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, all of them merged at once."""
        end, ids = self.size - 1, self.ids
        symbols = [end]  # so that every place has a neighbour
        for piece in pieces:
            symbols += [ids[c] for c in piece[:-1]]
            symbols += [ids[piece[-1] + self.suffix], end]
        merged = np.array(symbols, np.int64)
        ends = np.flatnonzero(merged == end)
        alive = self.merge(merged)
        alive[ends] = False
        data = merged[alive].astype("<u4").tobytes()
        bounds = (np.cumsum(alive)[ends] * 4).tolist()
        return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merges ``symbols`` in place and returns which places still hold one."""
        alive = np.ones(len(symbols), bool)
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if len(at):
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts)):
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places[rank].append(part)

        enter(np.arange(len(symbols) - 1))
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            left, right = self.left[rank], self.right[rank]
            at = at[alive[at] & (symbols[at] == left)]
            at = at[symbols[after[at]] == right]
            if left == right:
                at = _every_other(at, after)
            gone = after[at]
            symbols[at] = self.made[rank]
            alive[gone] = False
            after[at] = after[gone]
            before[after[at]] = at
            enter(np.unique(np.concatenate([before[at], at])))
        return alive

    def decode(self, ids: list[bytes]) -> list[str]:
        """The tokens of each text, joined by spaces, as the library decodes without a decoder."""
        offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        tokens = self.tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tokens), " ").to_pylist()


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of the same symbol, those that merging from the left takes."""
    chosen, taken = [], -1
    for place, following in zip(at.tolist(), after[at].tolist()):
        if place != taken:
            chosen.append(place)
            taken = following
    return np.array(chosen, np.int64)


@functools.lru_cache(maxsize=2)
def pair_index_encoder(vocabulary: str) -> PairIndexEncoder:
    return PairIndexEncoder(vocabulary)


def _coder(vocabulary: str):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_index_encoder(vocabulary)
        for batch in batches:
            lengths = pc.utf8_length(batch.column(1)).fill_null(0).to_pylist()
            for part in in_portions(lengths, 1_000_000):
                ids = encoder.encode([text or "" for text in batch.column(1)[part].to_pylist()])
                columns = [batch.column(0)[part.start : part.stop], pa.array([len(i) // 4 for i in ids], pa.int64())]
                columns += [pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())]
                yield pa.record_batch(columns, ["id", "n_tokens", "ids", "decoded"])
        encoder.forget()

    return code


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids, decoded)``: every text's token ids, and the text that they decode to.

    ``vocabulary`` is the JSON text of a ``tokenizers`` vocabulary without a decoder.
    ``ids`` holds little-endian unsigned 32-bit integers.  No special tokens are added;
    their strings inside a text become their ids.  One row comes back per input row; a
    null text counts as the empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(_coder(vocabulary), f"id {id_type}, n_tokens bigint, ids binary, decoded string")
    return coded.withColumnRenamed("id", id_col)
