"""Nearest vectors by inner product with randomly rotated one-bit codes.

Each vector is rotated at random and stored as the signs of its coordinates, with two
scalars that turn a product with the signs into an unbiased estimate of the inner
product and bound its error (Gao and Long, 2024).  Per query only the vectors whose
upper bound reaches the k-th best lower bound are compared exactly.

Queries and vectors meet in cells of bounded size, so no task holds all of either.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.tables import saved

#: Standard deviations of the estimate within which a vector is still reranked; an
#: estimate is off by more for about 1 vector in 700.
ERROR_FACTOR = 3.2
QUERIES_PER_CELL = 4096
VECTORS_PER_CELL = 16384
_QUERIES_AT_ONCE = 128


@functools.lru_cache(maxsize=4)
def _rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _encode(batches):
    for batch in batches:
        lengths = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for d in np.unique(lengths[lengths > 0]).tolist():
            rows = batch.filter(pa.array(lengths == d))
            vectors = _matrix(pa.chunked_array([rows.column(1)]), d)
            norms = np.linalg.norm(vectors, axis=1)
            good = np.isfinite(vectors).all(axis=1) & (norms > 0) & np.isfinite(norms)
            rows, vectors, norms = rows.filter(pa.array(good)), vectors[good], norms[good]
            rotated = vectors @ _rotation(d)
            codes = np.packbits(rotated > 0, axis=1)
            # The cosine between a vector and its code, from which both scalars follow.
            cosine = np.minimum(np.abs(rotated).sum(axis=1) / (np.sqrt(d) * norms), 1.0)
            error = norms * np.sqrt((1 - cosine**2) / max(d - 1, 1)) / cosine
            columns = [rows.column(0), rows.column(2), pa.array(np.full(len(norms), d)), rows.column(1)]
            columns += [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norms / cosine), pa.array(error)]
            yield pa.record_batch(columns, ["id", "asks", "dimensions", "vector", "code", "scale", "error"])


def _searcher(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(queries) and len(vectors):
            d = queries["dimensions"][0].as_py()
            q, v = _matrix(queries["vector"], d), _matrix(vectors["vector"], d)
            query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
            packed = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1, count=d).astype(np.float32) * 2 - 1
            scale = (vectors["scale"].to_numpy() / np.sqrt(d)).astype(np.float32)
            error = (ERROR_FACTOR * vectors["error"].to_numpy()).astype(np.float32)
            rotated = (q @ _rotation(d)).astype(np.float32)
            lengths = np.linalg.norm(q, axis=1).astype(np.float32)
            for i in range(0, len(q), _QUERIES_AT_ONCE):
                estimates = (rotated[i : i + _QUERIES_AT_ONCE] @ signs.T) * scale
                for j, estimate in enumerate(estimates, i):
                    slack = error * lengths[j]
                    near = np.arange(len(ids))
                    if len(ids) > k + 1:  # one of them may be the query itself
                        sure = np.partition(estimate - slack, len(ids) - k - 1)[len(ids) - k - 1]
                        near = np.flatnonzero(estimate + slack >= sure)
                    near = near[ids[near] != query_ids[j]]
                    # Row by row, so that equal vectors get equal scores.
                    scores = (v[near] * q[j]).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:k]
                    found[0].append(np.full(len(best), query_ids[j]))
                    found[1].append(ids[near][best])
                    found[2].append(scores[best])
        arrays = [np.concatenate(x) if x else np.zeros(0) for x in found]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(a).cast(t) for a, t in zip(arrays, types)], ["query_id", "id", "score"])

    return search


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``(query_id, rank, id, score)``.

    ``is_query`` picks the queries among the rows; every other row is a candidate.
    Scores are exact, in double precision, on the vectors as given; equal scores rank
    by smaller id.  Ids are integers.

    * Rows without id, and vectors that are null, zero or hold null or non-finite
      components, take no part.  Vectors are compared with those of their own length.
    * A query with fewer candidates gets them all; repeated rows are candidates each,
      but a repeated query id is asked once, with the least of its vectors.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.filter("id is not null and vector is not null")
    vector_type = rows.schema["vector"].dataType.simpleString()
    codes = rows.select("id", "vector", "asks").mapInArrow(
        _encode, f"id bigint, asks boolean, dimensions bigint, vector {vector_type}, code binary, scale double, error double"
    )
    codes = saved(codes, "vector-codes")
    queries = codes.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = queries.withColumn("dimensions", F.size("vector").cast("bigint"))

    groups = -(-queries.count() // QUERIES_PER_CELL) or 1
    slices = -(-codes.count() // VECTORS_PER_CELL) or 1
    cell = ["dimensions", "group", "slice"]
    queries = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    queries = queries.withColumn("slice", F.explode(_numbers(slices)))
    codes = codes.withColumn("slice", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices)))
    codes = codes.withColumn("group", F.explode(_numbers(groups)))
    found = queries.groupBy(*cell).cogroup(codes.groupBy(*cell)).applyInArrow(_searcher(k), "query_id bigint, id bigint, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
