"""Toxicity scores by the nearest labelled examples.

A bounded sample of labelled texts is indexed, and every text is held against it by the
cosine of TF-IDF vectors over whole words.  A word weighs more the more surely it goes
with a label, but none is left out.  Each word's posting list is cut into blocks of
examples that carry the word's greatest weight in them (Ding and Suel, 2011).  The sum of
these bounds how near any example of a block can be, so blocks that can't hold one of the
nearest are skipped, and the neighbours found are exactly the nearest.  They vote by
similarity, and come back as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import saved
from hourglass.llm.words import LETTERS_AND_DIGITS, word_hashes

#: Bound of the sample.
EXAMPLES_PER_LABEL = 1500
NEIGHBOURS = 15
#: Examples in a block of the index, and the blocks that are searched before any is skipped.
BLOCK = 32
FIRST_BLOCKS = 12
#: Weight of the labels' overall share in a score, as if it were so similar a neighbour.
PRIOR_WEIGHT = 1.0
#: Association (G-squared) that a word may have by chance; up to there it counts for little.
CHANCE = 3.0
#: Bytes of text that are cut into words at once.
PORTION = 1 << 20
_ROUNDING = 1e-9


def _ranges(starts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from ``starts[i]`` to ``starts[i + 1]`` for every item i, and how many each has."""
    sizes = starts[items + 1] - starts[items]
    return np.repeat(starts[items] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about ``PORTION`` bytes, or one longer text."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + PORTION, side="right")))
        yield texts.slice(first, last - first)
        first = last


def word_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, word, count)`` for the distinct words of each text that are in the sorted ``vocabulary`` of hashes."""
    hashes, begins = word_hashes(texts, LETTERS_AND_DIGITS)
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.searchsorted(vocabulary, hashes)
    words[words == len(vocabulary)] = 0
    known = vocabulary[words] == hashes
    rows = np.repeat(np.arange(len(texts)), np.diff(begins))
    keys, counts = np.unique(rows[known] * len(vocabulary) + words[known], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), counts


def without_copies(rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` examples share less than half of all their words with each earlier one that stays."""
    sizes, begins = np.bincount(rows, minlength=n), np.searchsorted(rows, np.arange(n + 1))
    by_word = np.argsort(words, kind="stable")
    lists = np.searchsorted(words[by_word], np.arange(words.max(initial=-1) + 2))
    stays = np.ones(n, bool)
    for i in range(n):
        at, _ = _ranges(lists, words[begins[i] : begins[i + 1]])
        common = np.bincount(rows[by_word[at]], minlength=n)[:i]
        stays[i] = not np.any(stays[:i] & (common > 0) & (2 * common >= sizes[:i] + sizes[i] - common))
    return stays


@dataclass
class ToxicityModel:
    """Words, labelled examples and their index; bounded by the sample."""

    vocabulary: np.ndarray  # sorted hashes
    weights: np.ndarray  # of a word: IDF times association with a label
    ids: list
    toxic: np.ndarray
    vote: np.ndarray  # of an example, by how rare its label is outside the sample
    share: float
    lists: np.ndarray = None  # word w has the list parts from lists[w] to lists[w + 1]
    blocks: np.ndarray = None  # of a part: its block of examples
    most: np.ndarray = None  # of a part: the greatest weight in it
    parts: np.ndarray = None  # part p has the postings from parts[p] to parts[p + 1]
    holders: np.ndarray = None  # of a posting: the example
    values: np.ndarray = None  # of a posting: the word's weight in the example

    def vectors(self, rows: np.ndarray, words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of ``n`` texts: words, their weights, and where each text's begin."""
        weights = (1 + np.log(counts)) * self.weights[words]
        rows, words, weights = rows[weights > 0], words[weights > 0], weights[weights > 0]
        norms = np.sqrt(np.bincount(rows, weights * weights, n))
        return words, weights / norms[rows], np.searchsorted(rows, np.arange(n + 1))

    def index(self, words: np.ndarray, weights: np.ndarray, begins: np.ndarray) -> None:
        """Takes in the examples' vectors; examples of one label and heaviest word stand together."""
        spans = list(zip(begins[:-1], begins[1:]))
        heaviest = [words[a + np.argmax(weights[a:b])] if b > a else -1 for a, b in spans]
        order = np.lexsort((heaviest, self.toxic))
        self.ids, self.toxic, self.vote = [self.ids[i] for i in order], self.toxic[order], self.vote[order]
        holders = np.repeat(np.argsort(order), np.diff(begins))
        by_word = np.lexsort((holders, words))
        words, self.holders, self.values = words[by_word], holders[by_word], weights[by_word]
        blocks = self.holders // BLOCK
        first = np.flatnonzero(np.diff(words, prepend=-1) | np.diff(blocks, prepend=-1))
        self.blocks, self.parts = blocks[first], np.append(first, len(words))
        self.most = np.maximum.reduceat(self.values, first) if len(first) else np.zeros(0)
        self.lists = np.searchsorted(words[first], np.arange(len(self.weights) + 1))

    def nearest(self, words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples, best first, and their cosines; equal ones in the order of the index."""
        parts, sizes = _ranges(self.lists, words)
        weights, blocks = np.repeat(weights, sizes), self.blocks[parts]
        bounds = np.bincount(blocks, weights * self.most[parts], -(-len(self.ids) // BLOCK)) + _ROUNDING
        similar = np.zeros(len(self.ids))
        search = np.zeros(len(bounds), bool)
        search[np.argsort(-bounds)[:FIRST_BLOCKS]] = True
        left = ~search
        while search.any():
            chosen = search[blocks]
            at, sizes = _ranges(self.parts, parts[chosen])
            similar += np.bincount(self.holders[at], self.values[at] * np.repeat(weights[chosen], sizes), len(similar))
            least = np.partition(similar, -NEIGHBOURS)[-NEIGHBOURS] if len(similar) > NEIGHBOURS else 0
            search = left & (bounds >= max(least, 2 * _ROUNDING))
            left &= ~search
        similar = similar.round(12)
        near = np.flatnonzero((similar >= round(least, 12)) & (similar > 0)) if len(similar) else np.zeros(0, int)
        near = near[np.argsort(-similar[near], kind="stable")][:NEIGHBOURS]
        return near, similar[near]

    def scores(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """For each text the share of toxic votes, and the neighbours that cast them."""
        for portion in _portions(texts):
            words, weights, begins = self.vectors(*word_counts(portion, self.vocabulary), len(portion))
            for a, b in zip(begins[:-1], begins[1:]):
                best, similar = self.nearest(words[a:b], weights[a:b]) if b > a else (np.zeros(0, int), np.zeros(0))
                votes = similar * self.vote[best]
                toxic = PRIOR_WEIGHT * self.share + float(votes @ self.toxic[best])
                score = toxic / (PRIOR_WEIGHT + float(votes.sum())) if len(best) else self.share
                yield score, list(zip(similar.tolist(), best.tolist()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> ToxicityModel:
    """A model of at most ``examples_per_label`` labelled texts per label, chosen by a hash of their ids.

    Labels other than 0 and 1 are ignored, and so are labelled ids without a text;
    of texts that share an id the least counts.  Texts stay on the executors.  Without
    labels or documents the model scores every text 0.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    totals = dict(marks.groupBy("label").count().collect())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = [marks.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(examples_per_label) for label in (0, 1)]
    examples = texts.filter("text is not null").join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "id")
    examples = saved(examples.groupBy("id", "label").agg(F.min("text").alias("text")), "toxicity-examples")
    id_type = examples.schema["id"].dataType.simpleString()
    counted = examples.mapInArrow(_example_words, f"id {id_type}, label int, words binary, counts binary").collect()
    counted = sorted((i, label, np.frombuffer(own, np.uint64), np.frombuffer(n, np.int64)) for i, label, own, n in counted if own)
    hashes = np.concatenate([own for _, _, own, _ in counted]) if counted else np.zeros(0, np.uint64)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    rows = np.repeat(np.arange(len(counted)), [len(own) for _, _, own, _ in counted])
    counts = np.concatenate([n for _, _, _, n in counted]) if counted else np.zeros(0, np.int64)

    sizes = Counter(label for _, label, _, _ in counted)
    toxic = np.array([label for _, label, _, _ in counted], float)

    # How many of all texts hold each word; the number after the last word stands for the texts themselves.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by the sample
    held = texts.select("text").dropna().mapInArrow(_text_counter(shared), "word int, texts bigint")
    held = held.groupBy("word").agg(F.sum("texts").alias("texts")).toArrow()
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[held.column(0).to_numpy()] = held.column(1).to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    # Copies of one text would make its chance words look telling, so they count once here.
    single = without_copies(rows, words, len(counted))
    by_label = [np.bincount(words[(single & (toxic == label))[rows]], minlength=len(vocabulary)) for label in (0, 1)]
    association = _association(by_label[1], np.sum(single & (toxic == 1)), by_label[0], np.sum(single & (toxic == 0)))
    association = np.maximum(association - CHANCE, association / 50)
    vote = np.array([totals[label] / sizes[label] for _, label, _, _ in counted]) * len(counted) / max(1, sum(totals.values()))
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    model = ToxicityModel(vocabulary, idf * association, [c[0] for c in counted], toxic, vote, share)
    model.index(*model.vectors(rows, words, counts, len(counted)))
    return model


def _association(toxic: np.ndarray, all_toxic: int, other: np.ndarray, all_other: int) -> np.ndarray:
    """How unlikely it is that words are spread over the labels so by chance (G-squared)."""
    p = (toxic + other) / max(1, all_toxic + all_other)

    def part(k: np.ndarray, n: int) -> np.ndarray:
        return sum(x * np.log(np.where(x > 0, x, 1) / np.where(x > 0, n * q, 1)) for x, q in ((k, p), (n - k, 1 - p)))

    return np.maximum(2 * (part(toxic, all_toxic) + part(other, all_other)), 0)


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each example as hashes, and how often each occurs."""
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            hashes, _ = word_hashes(batch.column(2).slice(i, 1), LETTERS_AND_DIGITS)
            found.append(np.unique(hashes, return_counts=True))
        parts = [pa.array([part[k].tobytes() for part in found], pa.binary()) for k in (0, 1)]
        yield pa.record_batch([*batch.columns[:2], *parts], ["id", "label", "words", "counts"])


def _text_counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        held = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for portion in _portions(batch.column(0)):
                held[:-1] += np.bincount(word_counts(portion, vocabulary)[1], minlength=len(vocabulary))
            held[-1] += batch.num_rows
        found = np.flatnonzero(held)
        yield pa.record_batch([pa.array(found.astype(np.int32)), pa.array(held[found])], ["word", "texts"])

    return count


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        for batch in batches:
            scores, evidence = [], []
            for value, best in model.scores(batch.column(1)):
                scores.append(value)
                evidence.append([{"id": str(model.ids[i]), "similarity": s, "toxic": int(model.toxic[i])} for s, i in best[:3]])
            kind = pa.list_(pa.struct([("id", pa.string()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["id", "score", "evidence"])

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, evidence)`` of every text; scores run from 0 to 1, and 0.5 and more is toxic.

    ``evidence`` names up to three nearest examples with similarity and label.  One row
    comes back per input row.  A text without a word of any example, and a null or empty one,
    scores the share of toxic labels.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, score double, evidence array<struct<id:string,similarity:double,toxic:int>>"
    return rows.mapInArrow(_scorer(shared), schema).withColumnRenamed("id", id_col)
