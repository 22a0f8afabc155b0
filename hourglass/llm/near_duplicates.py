"""Near-duplicate documents by min-max hashing of word shingles.

Every document is sketched once.  Under each hash permutation both the least and
the greatest value of its shingles are kept (Ji et al., 2013), so half as many
permutations fill a signature.  Bands of the signature name buckets, and documents
that share a bucket are compared on their full shingle sets.

Buckets are worked off without listing their pairs.  The document of each bucket that
shares buckets with most others leads it, and every member is compared with its leader
alone, which links most groups of copies at once.  What is left are members that their
leader isn't similar enough to.  They may still be linked with each other or with the
leader's group, and are compared by how they differ from the leader: the shingles that
only one of two documents has are those that only one of their two differences has.
Differences are short, so members meet as arrays in cells of bounded size, which return
no more links than join components.  No link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.components import connected_components
from hourglass.llm.tables import saved
from hourglass.llm.words import NOT_WHITE_SPACE, mixed, ngram_hashes, word_hashes
from hourglass.operators.joins import join_lookup

#: A document as similar as the threshold misses every bucket with a probability of
#: about 0.0005 at 0.85 and 0.01 at 0.8.
BANDS = 24
BAND_VALUES = 8
_PERMUTATIONS = BANDS * BAND_VALUES // 2
_random = np.random.default_rng(85)
_FACTORS = _random.integers(0, 2**32, _PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, _PERMUTATIONS, dtype=np.uint32)
_BLOCK = 1 << 15
#: Shingles, by which members differ from their leader, that one cell takes from each side.
CELL_VALUES = 1 << 18


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer than ``words`` words are one shingle."""
    hashes, begins = word_hashes(texts, NOT_WHITE_SPACE)
    grams = ngram_hashes(hashes, words)
    sets = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        else:
            sets.append(ngram_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least and greatest value of each (non-empty) set under every permutation."""
    out = np.empty((2 * _PERMUTATIONS, len(sets)), np.uint32)
    sizes = np.array([len(s) for s in sets])
    first = 0
    while first < len(sets):  # blocks that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), _BLOCK)) + first)
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[first:last]) - sizes[first:last]
        for k in range(_PERMUTATIONS):
            permuted = values * _FACTORS[k] + _SHIFTS[k]
            out[2 * k, first:last] = np.minimum.reduceat(permuted, starts)
            out[2 * k + 1, first:last] = np.maximum.reduceat(permuted, starts)
        first = last
    return out


def _buckets(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and document."""
    bands = signatures.astype(np.uint64).reshape(BANDS, BAND_VALUES, -1)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], bands.shape[2], axis=1)
    for k in range(BAND_VALUES):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.T


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            keys = np.zeros((0, BANDS), np.uint64)
            if len(filled):
                keys = _buckets(_signatures([sets[i] for i in filled]))
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                ],
                ["id", "n", "same", "buckets"],
            )

    return sketch


def _set_writer(words: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return write


def _comparer(percent: int):
    """Compares members with their leaders: whether they are linked, and the shingles that only one of them has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, linked, differences = [], [], []
            for x, y, alone in zip(batch.column("x"), batch.column("y"), batch.column("alone").to_pylist()):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                apart = np.setxor1d(x, y, assume_unique=True)
                sizes.append(len(x))
                linked.append(_similar(len(x) + len(y), len(apart), percent))
                differences.append(None if alone else apart.tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(linked, pa.bool_()), pa.array(differences, pa.binary())]
            yield pa.record_batch([batch.column("id"), batch.column("lead"), *columns], ["id", "lead", "n", "linked", "apart"])

    return compare


def _similar(sizes, apart, percent: int):
    """Whether sets of ``sizes`` shingles together, ``apart`` of them in one set only, share ``percent`` of their union."""
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def _cell_joiner(percent: int):
    """Links between the components of a cell: its guests against its residents."""

    def join(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        n, guest = cell["n"].to_numpy(), cell["guest"].to_numpy()
        codes = cell["component"].combine_chunks().dictionary_encode()
        label, names = codes.indices.to_numpy().copy(), codes.dictionary
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in cell["apart"]]
        guests, residents = np.flatnonzero(guest), np.flatnonzero(~guest)
        links = []
        if len(guests) and len(residents):
            sizes = np.array([len(sets[i]) for i in residents])
            values = np.concatenate([sets[i] for i in residents])
            order = np.argsort(values, kind="stable")
            values, owners = values[order], np.repeat(np.arange(len(residents)), sizes)[order]
            for x in guests:
                low, high = np.searchsorted(values, sets[x]), np.searchsorted(values, sets[x], "right")
                shared = high - low
                places = np.repeat(low - np.cumsum(shared) + shared, shared) + np.arange(shared.sum())
                common = np.bincount(owners[places], minlength=len(residents))
                near = _similar(n[x] + n[residents], len(sets[x]) + sizes - 2 * common, percent)
                for other in np.unique(label[residents[near]]):
                    if other != label[x]:
                        links.append((other, label[x]))
                        label[label == other] = label[x]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": names.take(pa.array(ends[:, 0])), "b": names.take(pa.array(ends[:, 1]))})

    return join


def _members(entries: DataFrame) -> DataFrame:
    """``(id, lead)`` for every document and the leaders of its buckets, given ``(bucket, id)``."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    entries = saved(entries.join(sizes, "bucket"), "near-duplicates")
    met = entries.groupBy("id").agg(F.sum("size").alias("met"))
    leads = entries.join(met, "id").groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "id"))["id"].alias("lead"))
    return saved(entries.join(leads, "bucket").filter("id != lead").select("id", "lead").distinct(), "near-duplicates")


def _with_component(rows: DataFrame, components: DataFrame, on: str, name: str) -> DataFrame:
    """``rows`` with the component of ``on``, which is itself if it has no links."""
    found = components.select(F.col("id").alias(on), F.col("component").alias("_found"))
    return rows.join(found, on, "left").withColumn(name, F.coalesce("_found", on)).drop("_found")


def _cells(members: DataFrame, components: DataFrame, cell_values: int) -> DataFrame:
    """Members of leaders whose group isn't one component, dealt into cells.

    Members outside the leader's component are guests of all cells, and every member
    is a resident of one, so each guest meets every other member.
    """
    weight = F.length("apart") / 8 + 16
    placed = _with_component(members.filter("apart is not null"), components, "id", "component")
    placed = _with_component(placed, components, "lead", "lead_component")
    placed = placed.withColumn("strange", F.col("component") != F.col("lead_component"))
    groups = placed.groupBy("lead").agg(
        F.ceil(F.sum(weight) / cell_values).alias("rows"),
        F.ceil(F.sum(F.when(F.col("strange"), weight)) / cell_values).alias("columns"),
    )
    placed = placed.join(groups.filter("columns > 0"), "lead")
    row, column = F.pmod(F.xxhash64("id"), "rows"), F.pmod(F.xxhash64("id", F.lit(1)), "columns")
    kept = ["lead", "n", "component", "apart"]
    residents = placed.select(
        *kept, F.lit(False).alias("guest"), row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column")
    )
    guests = placed.filter("strange").select(
        *kept, F.lit(True).alias("guest"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column")
    )
    return residents.unionByName(guests)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 5, min_percent: int = 80,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """The near-duplicate group of every document: ``(id, n_shingles, component_id, kept)``.

    Words are runs of characters other than ASCII white space, A-Z taken as a-z.
    Two documents are linked when their shingle sets share at least ``min_percent``
    percent of their union.  ``component_id`` is the smallest id reachable by links,
    the document's own included, and ``kept`` marks the document that bears it.
    ``cell_values`` bounds the memory of a task that compares members of large groups.

    * One row comes back per input row.  A null, empty or white-space-only text has no
      shingles and no links.
    * Rows that repeat an id are each placed by their own text.
    * A row without an id takes no part in links: its component is null, and it is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = saved(
        texts.mapInArrow(_sketcher(shingle_words), f"id {id_type}, n bigint, same binary, buckets array<bigint>"),
        "near-duplicates",
    )

    # Texts with equal sets are one group whatever its size; its smallest id stands for it.
    groups = sketches.filter("id is not null and n > 0").groupBy("same").agg(F.min("id").alias("id"))
    groups = saved(groups, "near-duplicates")
    entries = sketches.join(groups, ["id", "same"]).select(F.explode("buckets").alias("bucket"), "id").distinct()
    pairs = _members(entries)
    sets = saved(
        join_lookup(texts, pairs.select(F.explode(F.array("id", "lead")).alias("id")).distinct(), "id", "left_semi")
        .mapInArrow(_set_writer(shingle_words), f"id {id_type}, shingles binary")
        .filter("length(shingles) > 0"),
        "near-duplicates",
    )
    leads = pairs.groupBy("lead").agg((F.count("*") == 1).alias("alone"))
    leads = leads.join(sets.select(F.col("id").alias("lead"), F.col("shingles").alias("y")), "lead")
    members = saved(
        pairs.join(leads, "lead")
        .join(sets.select("id", F.col("shingles").alias("x")), "id")
        .mapInArrow(_comparer(min_percent), f"id {id_type}, lead {id_type}, n bigint, linked boolean, apart binary"),
        "near-duplicates",
    )
    components = connected_components(members.filter("linked").select(F.col("id").alias("a"), F.col("lead").alias("b")))
    joined = _cells(members, components, cell_values).groupBy("lead", "row", "column")
    links = saved(joined.applyInArrow(_cell_joiner(min_percent), f"a {id_type}, b {id_type}"), "near-duplicates")

    groups = _with_component(groups, components, "id", "component")
    groups = _with_component(groups, connected_components(links), "component", "component_id").select("same", "component_id")
    return (
        sketches.select("id", F.col("n").alias("n_shingles"), "same")
        .join(groups, "same", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id")
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
