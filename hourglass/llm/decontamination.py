"""Benchmark items inside documents, found by winnowed fingerprints and extended word by word.

Of every ``span`` consecutive words, winnowing (Schleimer et al., 2003) keeps the
least hash among their shorter word n-grams.  A passage of ``span`` words that a
document shares with an item therefore always yields a shared fingerprint.  Documents
that share one are compared in full: every window of ``span`` words is looked up, and
overlapping hits grow into the spans that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.spans import merged_spans
from hourglass.llm.tables import saved
from hourglass.llm.words import LETTERS_AND_DIGITS, ngram_hashes, word_hashes
from hourglass.operators.joins import join_lookup

#: Fingerprints are first looked up in a bit map of this fixed size, which tasks carry
#: along.  A benchmark that fills it makes the join larger, not the result smaller.
FILTER_BITS = 1 << 22
_BITMAP_BITS = 8 * 4096  # of one row of Spark's bitmap aggregates


def _winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` consecutive hashes, runs of the same one kept once."""
    count = len(grams) - window + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    least = grams[:count].copy()
    for k in range(1, window):
        np.minimum(least, grams[k : k + count], out=least)
    return least[np.concatenate([[True], least[1:] != least[:-1]])]


def _among(hashes: np.ndarray, bits: np.ndarray | None) -> np.ndarray:
    if bits is None:
        return np.ones(len(hashes), bool)
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _fingerprinter(span: int, short: list[int] | None, bits: np.ndarray | None):
    """``(id, n_words, prints)``: winnowed hashes, and the windows of the short items' lengths.

    ``short`` None means the texts are items: one of fewer than ``span`` words is one window.
    """
    gram = span // 2 + 1

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, begins = word_hashes(batch.column(1), LETTERS_AND_DIGITS)
            found = []
            for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
                own, n = hashes[a:b], b - a
                parts = [_winnowed(ngram_hashes(own, gram), span - gram + 1)]
                parts += [ngram_hashes(own, k) for k in ([n] if 0 < n < span else []) if short is None]
                parts += [ngram_hashes(own, k) for k in short or []]
                own = np.concatenate(parts)
                found.append(np.unique(own[_among(own, bits)]).view(np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(begins)), pa.array(found, pa.list_(pa.int64()))],
                ["id", "n_words", "prints"],
            )

    return prints


def _window_finder(span: int, short: list[int] | None, bits: np.ndarray | None):
    """``(id, position, words, window)`` for each window that may be an item's."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, begins = word_hashes(batch.column(1), LETTERS_AND_DIGITS)
            for row, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                lengths = [span, *short] if short is not None else [min(span, b - a)] if b > a else []
                for n in lengths:
                    grams = ngram_hashes(hashes[a:b], n)
                    at = np.flatnonzero(_among(grams, bits))
                    if len(at):
                        ids = batch.column(0).take(pa.array(np.full(len(at), row)))
                        columns = [ids, pa.array(at), pa.array(np.full(len(at), n)), pa.array(grams[at].view(np.int64))]
                        yield pa.record_batch(columns, ["id", "position", "words", "window"])

    return find


def _filter_of(hashes: DataFrame, col: str) -> np.ndarray:
    """The low bits of a column of hashes as a bit map, gathered in at most 128 rows of 4 KB."""
    slot = F.col(col).bitwiseAND(FILTER_BITS - 1)
    maps = hashes.groupBy(F.floor(slot / _BITMAP_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(slot % _BITMAP_BITS).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, chunk in maps.collect():
        bits[part * 4096 : (part + 1) * 4096] = np.frombuffer(chunk, np.uint8)
    return bits


def benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    span: int = 10,
    min_item_words: int = 1,
) -> DataFrame:
    """Passages of benchmark items in every document: ``(id, n_words, spans, item_ids)``.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII,
    A-Z taken as a-z.  A window is ``span`` consecutive words of an item, or the whole
    item if it is shorter but has at least ``min_item_words``.  ``spans`` lists the
    stretches of words ``[begin, end)`` covered by windows, in order, and ``item_ids``
    the items, as sorted strings, whose windows occur.

    * One row comes back per document id and text length in words; a null or empty text
      has no words and no hits, and repeated rows give one row.
    * Null item ids never match; items without words have no windows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    items = items.dropna()

    windows = items.mapInArrow(_window_finder(span, None, None), "id string, position bigint, words bigint, window bigint")
    windows = saved(windows.filter(F.col("words") >= min_item_words).distinct(), "benchmark-windows")
    item_prints = items.join(windows.select("id").distinct(), "id", "left_semi").mapInArrow(
        _fingerprinter(span, None, None), "id string, n_words bigint, prints array<bigint>"
    )
    item_prints = saved(item_prints.select(F.explode("prints").alias("print")).distinct(), "benchmark-prints")
    short = sorted(n for (n,) in windows.filter(F.col("words") < span).select("words").distinct().collect())

    prints = saved(
        texts.mapInArrow(
            _fingerprinter(span, short, _filter_of(item_prints, "print")),
            f"id {id_type}, n_words bigint, prints array<bigint>",
        ),
        "document-prints",
    )
    suspects = join_lookup(prints.select("id", F.explode("prints").alias("print")), item_prints, "print").select("id").distinct()

    found = join_lookup(texts, saved(suspects, "suspects"), "id", "left_semi").mapInArrow(
        _window_finder(span, short, _filter_of(windows, "window")),
        f"id {id_type}, position bigint, words bigint, window bigint",
    )
    keys = windows.select("window", "words").distinct()
    hits = saved(join_lookup(found, keys, ["window", "words"]), "benchmark-hits")

    covered = hits.select("id", F.col("position").alias("begin"), (F.col("position") + F.col("words")).alias("end"))
    spans = merged_spans(covered, ["id"]).groupBy("id")
    spans = spans.agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    owners = windows.select("window", "words", F.col("id").alias("item")).distinct()
    matched = join_lookup(hits.select("id", "window", "words").distinct(), owners, ["window", "words"])
    matched = matched.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    return (
        prints.select("id", "n_words")
        .distinct()
        .join(spans, "id", "left")
        .join(matched, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("spans", F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)")).alias("spans"),
            F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
        )
    )
