"""Whitening of embeddings by an incremental eigendecomposition.

Every partition keeps the spectrum of the vectors it has seen: their number, mean, and
the eigenvalues and eigenvectors of their scatter.  Each further vector is a centred
rank-one update, whose eigenvalues are the roots of a secular equation between the old
ones; directions that the update doesn't touch, and equal eigenvalues, are deflated.
Two spectra are combined by successive rank-one updates with the eigenvectors of one and
the difference of the means.  A last pass over the vectors projects their covariance on
the combined eigenvectors and solves the small problem that is left (Rayleigh-Ritz), which
makes the result exact to double precision.

No task holds more than a few spectra, whose size follows the dimensions alone.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import saved

#: Partial results that one task combines.
COMBINED_AT_ONCE = 32
_EPS = np.finfo(float).eps
_LONGEST = 2**63 - 1


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``: each one's lower pole, and how far above it lies.

    ``poles`` ascend strictly and ``weights`` are positive, so there is one root above each
    pole.  Roots are kept as distances from the nearer pole until the end, as their own
    values would lose the digits that eigenvectors need.  Returns the matrix of
    ``poles[j] - root[i]`` and the roots.
    """
    n = len(poles)
    top = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = top - poles
    above = np.arange(n)[:, None] < np.arange(n)

    def parts(shifted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = weights / shifted
        slopes = terms / shifted
        return 1 + terms.sum(axis=1), np.where(above, 0, slopes).sum(axis=1), np.where(above, slopes, 0).sum(axis=1)

    # The sign in the middle of a gap tells which pole is nearer.
    middle = poles[None, :] - poles[:, None] - gaps[:, None] / 2
    near_top = parts(middle)[0] < 0
    near_top[-1] = False  # the last root has no pole above
    origin = np.where(near_top, top, poles)
    from_origin = poles[None, :] - origin[:, None]
    low, high = np.where(near_top, -gaps / 2, 0.0), np.where(near_top, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    at = (low + high) / 2
    for _ in range(60):
        value, below, beyond = parts(from_origin - at[:, None])
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # A rational function with the two neighbouring poles meets value and slopes here; take its root.
        left, right = poles - origin - at, top - origin - at
        a = (left + right) * value - left * right * (below + beyond)
        b = left * right * value
        c = value - left * below - right * beyond
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = at + step
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        done = np.abs(moved - at) <= 4 * _EPS * np.abs(moved)
        at = moved
        if done.all():
            break
    return from_origin - at[:, None], origin + at


def updated(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors * values * vectors^T + update * update^T``, eigenvalues ascending."""
    z = update @ vectors
    length = np.linalg.norm(z)
    if length == 0:
        return values, vectors
    vectors = vectors.copy()
    tolerance = 8 * _EPS * max(values[-1], length * length)
    last = -1
    for i in range(len(values)):
        if abs(z[i]) * length <= tolerance:
            z[i] = 0
            continue
        if last >= 0 and values[i] - values[last] <= tolerance:
            # Equal eigenvalues: turn the pair so that the update meets only one of them.
            r = np.hypot(z[i], z[last])
            c, s = z[i] / r, z[last] / r
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0, r
        last = i
    touched = np.flatnonzero(z)
    if not len(touched):
        return values, vectors
    poles = values[touched]
    distances, roots = secular_roots(poles, z[touched] ** 2)
    # Weights for which the computed roots are exact (Gu and Eisenstat, 1994) keep the vectors orthogonal.
    others = poles[None, :] - poles[:, None]
    np.fill_diagonal(others, 1)
    weights = np.sqrt(np.abs(np.prod(distances / np.where(others.T == 0, 1, others), axis=0)))
    turned = np.copysign(weights, z[touched]) / distances
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[touched] = roots
    vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors, the scatter as eigenvalues and eigenvectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        self.values, self.vectors = updated(self.values, self.vectors, away * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.mean = self.mean + away / self.count

    def combine(self, other: Spectrum) -> None:
        total, away = self.count + other.count, other.mean - self.mean
        updates = [v * np.sqrt(e) for e, v in zip(other.values, other.vectors.T) if e > 0]
        for update in [*updates, away * np.sqrt(self.count * (other.count / total))]:
            self.values, self.vectors = updated(self.values, self.vectors, update)
        self.count, self.mean = total, self.mean + away * (other.count / total)

    def arrays(self) -> tuple:
        return np.array(self.count), self.mean, self.values, self.vectors


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _packed(arrays: tuple) -> bytes:
    out = io.BytesIO()
    np.savez(out, *arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return [arrays[name] for name in arrays.files]


def _reduced(rows: DataFrame, start: Callable, add: Callable, combine: Callable) -> list[np.ndarray]:
    """Arrays gathered from the one column of ``rows``: per partition at first, then from a few results at a time.

    ``start`` makes a state, ``add`` takes an Arrow column into it, ``combine`` another state;
    a state is a list of arrays whose size doesn't depend on the number of rows.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, seen = start(), False
        for batch in batches:
            seen = seen or batch.num_rows > 0
            state = add(state, batch.column(0))
        if seen:
            part = pa.array([TaskContext.get().partitionId()], pa.int64())
            yield pa.record_batch([part, pa.array([_packed(state)], pa.binary())], ["part", "state"])

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        state, *others = (_unpacked(s.as_py()) for s in group["state"])
        for other in others:
            state = combine(state, other)
        part = pa.array([group["part"][0].as_py() // COMBINED_AT_ONCE], pa.int64())
        return pa.table([part, pa.array([_packed(state)], pa.binary())], ["part", "state"])

    states = saved(rows.mapInArrow(gather, "part bigint, state binary"), "whitening")
    while states.count() > 1:
        together = states.groupBy(F.floor(F.col("part") / COMBINED_AT_ONCE)).applyInArrow(merge, "part bigint, state binary")
        states = saved(together, "whitening")
    return _unpacked(states.first()["state"])


def eigenvectors(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Orthogonal eigenvectors, as columns, of the scatter of the one column of ``vectors``."""

    def add(state: list, column: pa.Array) -> tuple:
        spectrum = Spectrum(int(state[0]), *state[1:])
        for vector in _matrix(column, dimensions).astype(float):
            spectrum.add(vector)
        return spectrum.arrays()

    def combine(state: list, other: list) -> tuple:
        spectrum = Spectrum(int(state[0]), *state[1:])
        spectrum.combine(Spectrum(int(other[0]), *other[1:]))
        return spectrum.arrays()

    *_, basis = _reduced(vectors, lambda: Spectrum.empty(dimensions).arrays(), add, combine)
    return np.linalg.qr(basis)[0]


def _covariance(vectors: DataFrame, dimensions: int, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """The covariance of the vectors' projections on ``basis``, centred before it is multiplied."""

    def add(state: list, column: pa.Array) -> list:
        projected = (_matrix(column, dimensions) - mean) @ basis
        return [state[0] + projected.T @ projected]

    width = basis.shape[1]
    (total,) = _reduced(vectors, lambda: [np.zeros((width, width))], add, lambda state, other: [state[0] + other[0]])
    return total / count


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Vectors in their strongest uncorrelated directions, each scaled to unit variance.

    Entries are first rounded down to whole multiples of ``1 / scale``.  The covariance is that
    of the distinct rounded vectors, so repeated ones don't pull it towards themselves.

    One row per vector and component, numbered from 1 by falling variance: ``n`` distinct
    vectors, ``deviation``, the exact sum over the dimensions of ``(n * x - sum of x)^2`` (null
    beyond 64 bits), ``whitened``, ``explained``, the component's share of the variance, and
    ``identity_error``, the largest deviation of the whitened covariance from the identity.

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do those
    of another length than most (ties: the shortest).  Directions without variance are no
    components, so there may be fewer than asked for, or none.  Each of several rows with one
    id, or without one, gets its own result.
    """
    spark = rows.sparkSession
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.filter(F.col("v").isNotNull() & finite & (F.size("v") > 0))
    whole = whole.select("id", F.transform("v", lambda c: F.floor(c * F.lit(float(scale)))).alias("x"))
    schema = (
        f"{id_col} {vectors.schema['id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
        "whitened double, explained double, identity_error double"
    )
    usual = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    d = usual["size"]
    whole = whole.filter(F.size("x") == d)
    fit = saved(whole.select("x").distinct(), "whitening")
    n = fit.count()
    totals = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
    sums = [int(s) for _, s in sorted(map(tuple, totals.collect()))]
    mean = np.array([s / n for s in sums])

    basis = eigenvectors(fit, d)
    variances, turned = np.linalg.eigh(_covariance(fit, d, mean, basis, n))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > d * _EPS * variances[-1]]
    if not len(order):
        return spark.createDataFrame([], schema)
    directions = basis @ turned[:, order] / np.sqrt(variances[order])
    explained = variances[order] / variances.sum()
    error = float(np.abs(_covariance(fit, d, mean, directions, n) - np.eye(len(order))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(order)
        for batch in batches:
            x = _matrix(batch.column(1), d)
            # Whole numbers of any size where 64 bits might not hold them.
            small = d * (n * float(np.abs(x).max(initial=0)) + max(map(abs, sums))) ** 2 < 2**62
            exact = x if small else x.astype(object)
            deviations = ((exact * n - np.array(sums, exact.dtype)) ** 2).sum(axis=1).tolist()
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(k * len(x), n)),
                    pa.array([v if v <= _LONGEST else None for v in deviations for _ in range(k)], pa.int64()),
                    pa.array(((x - mean) @ directions).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(k * len(x), error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(project, schema)
