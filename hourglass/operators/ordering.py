"""Exact order statistics and file-order positions without a global sort in one task.

Spark tables have no row order, and a ``row_number()`` over the whole table runs in
a single task.  The operators here keep the work distributed:

* :func:`order_statistics` finds exact k-th smallest values by histogram
  refinement: each pass is one aggregation returning at most a few thousand
  bucket counts, and the next pass only scans the bucket holding the answer.
* :func:`with_position` numbers rows 0, 1, 2, ... in a given order by range
  partitioning, counting rows per partition and adding partition offsets.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.config import ensure_checkpoint_dir

# Buckets per refinement pass.  The driver receives at most this many counts per
# searched range, and each pass narrows a range by about this factor.
BUCKETS = 4096
MAX_PASSES = 200


def _bucket_expr(x: Column, lo, hi, buckets: int, integral: bool = False) -> Column:
    # Monotone bucket assignment; rounding only moves bucket borders, which is
    # harmless because the next pass uses the actual min and max of a bucket.
    if integral:
        # Exact for any 64-bit range: (x - lo) * buckets / (hi - lo + 1) in 38 digits.
        dec = "decimal(38,0)"
        scaled = F.floor(
            (x.cast(dec) - F.lit(int(lo)).cast(dec)) * F.lit(buckets) / (F.lit(int(hi)).cast(dec) - F.lit(int(lo)).cast(dec) + 1)
        )
    else:
        span = float(hi) - float(lo)
        if span <= 0 or math.isinf(span):
            scaled = F.lit(0)
        else:
            scaled = F.floor((x.cast("double") - F.lit(float(lo))) / F.lit(span) * F.lit(buckets))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1)).cast("int")


def order_statistics(
    df: DataFrame, col: str, ranks: list[int] | Callable[[int], list[int]], buckets: int = BUCKETS
) -> dict[int, object]:
    """Exact values at 1-based ``ranks`` of the non-NULL values of ``col``, repeats kept.

    ``ranks`` may be a function of the value count n, so callers that need
    n-dependent ranks (percentiles, the k-th of n) pay for one counting pass only.
    Returns ``{rank: value}``.  NaN is not allowed (clean the column first).
    """
    values = df.select(F.col(col).alias("x")).filter(F.col("x").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _order_statistics(values, col, ranks, buckets)
    finally:
        values.unpersist()


def _order_statistics(values: DataFrame, col: str, ranks, buckets: int) -> dict[int, object]:
    integral = isinstance(values.schema["x"].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    stats = values.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n = stats["n"]
    wanted = ranks(n) if callable(ranks) else ranks
    if not wanted:
        return {"n": n}
    if n == 0:
        raise ValueError(f"no values in column {col!r}")
    for r in wanted:
        if r < 1 or r > n:
            raise ValueError(f"rank {r} outside 1..{n}")
    result: dict[int, object] = {"n": n}
    # The smallest and largest values are known from the first pass.
    pending = {}
    for r in set(wanted):
        if r == 1:
            result[r] = stats["lo"]
        elif r == n:
            result[r] = stats["hi"]
        else:
            # Open search: rank -> (lo, hi, number of values below lo).
            pending[r] = (stats["lo"], stats["hi"], 0)
    for _ in range(MAX_PASSES):
        for r, (lo, hi, below) in list(pending.items()):
            if lo == hi:
                result[r] = lo
                del pending[r]
        if not pending:
            return result
        ranges = sorted({(lo, hi) for lo, hi, _ in pending.values()})
        parts = []
        for i, (lo, hi) in enumerate(ranges):
            x = F.col("x")
            parts.append(
                values.filter((x >= F.lit(lo)) & (x <= F.lit(hi))).select(
                    F.lit(i).alias("r"), _bucket_expr(x, lo, hi, buckets, integral).alias("b"), x
                )
            )
        tagged = parts[0]
        for p in parts[1:]:
            tagged = tagged.unionAll(p)
        hist = (
            tagged.groupBy("r", "b")
            .agg(F.count("*").alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect()
        )
        by_range: dict[int, list] = {}
        for row in hist:
            by_range.setdefault(row["r"], []).append(row)
        for rows in by_range.values():
            rows.sort(key=lambda row: row["b"])
        for r, (lo, hi, below) in list(pending.items()):
            rows = by_range[ranges.index((lo, hi))]
            acc = below
            for row in rows:
                if acc + row["c"] >= r:
                    pending[r] = (row["lo"], row["hi"], acc)
                    break
                acc += row["c"]
    raise RuntimeError(f"order statistics of {col!r} did not converge")


def _percentile_ranks(n: int, qs: list[float]) -> dict[float, tuple[int, int, float]]:
    plan = {}
    for q in qs:
        h = (n - 1) * q
        f = math.floor(h)
        plan[q] = (f + 1, min(f + 2, n), h - f)
    return plan


def exact_percentiles(df: DataFrame, col: str, qs: list[float]) -> dict[float, float]:
    """Linearly interpolated percentiles, as NumPy's default method.

    With n sorted values x_0..x_(n-1) and h = (n - 1) q, the result is
    x_floor(h) + (h - floor(h)) (x_floor(h)+1 - x_floor(h)).
    """

    def ranks(n: int) -> list[int]:
        if n == 0:
            raise ValueError(f"no values in column {col!r} for percentiles")
        return sorted({r for lo, hi, _ in _percentile_ranks(n, qs).values() for r in (lo, hi)})

    stats = order_statistics(df, col, ranks)
    out = {}
    for q, (lo_rank, hi_rank, frac) in _percentile_ranks(stats["n"], qs).items():
        lo, hi = float(stats[lo_rank]), float(stats[hi_rank])
        out[q] = lo + frac * (hi - lo)
    return out


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 0-based consecutive position following ``order`` (which must be a total order).

    Rows are range-partitioned and sorted on ``order``; the per-partition row
    counts (one small row per partition) give each partition's offset.  The tagged
    rows are checkpointed so that positions survive executor loss and are stable
    between the counting job and later reads.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
        .collect()
    )
    offsets = []
    acc = 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], acc - row["_first"]))
        acc += row["_n"]
    if not offsets:
        return tagged.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    shift = spark.createDataFrame(offsets, "_part long, _shift long")
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(shift), "_part")
        .withColumn(name, F.col("_mid") + F.col("_shift"))
        .drop("_part", "_mid", "_shift")
    )


def head_rows(df: DataFrame, n: int, order_col: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (unique), or all rows when n <= 0.

    Implemented as a filter on the exact n-th smallest key, so any ``n`` works
    without pulling rows into one task.
    """
    if n <= 0:
        return df
    stats = order_statistics(df, order_col, lambda total: [n] if n < total else [])
    if n not in stats:
        return df
    return df.filter(F.col(order_col) <= F.lit(stats[n]))


def _train_count(n: int, train_share: float) -> int:
    # Integer arithmetic for the usual 80 percent avoids 0.8 * n rounding below.
    return (n * 8) // 10 if train_share == 0.8 else math.floor(n * train_share + 1e-9)


def ordered_cut(df: DataFrame, train_share: float = 0.8, order_col: str = "row_id"):
    """Key of the last train row of an ordered split, with the row count.

    Returns ``(n, k, cut)``: ``k = floor(train_share * n)`` rows with keys <= cut
    are train.  ``cut`` is None when ``k`` is 0.
    """
    stats = order_statistics(
        df, order_col, lambda total: [_train_count(total, train_share)] if _train_count(total, train_share) else []
    )
    n = stats.get("n", 0)
    k = _train_count(n, train_share)
    return n, k, stats.get(k) if k else None


def ordered_split(df: DataFrame, train_share: float = 0.8, order_col: str = "row_id") -> DataFrame:
    """Tag rows 'train' (first floor(share * n) by ``order_col``) or 'dev'; no shuffle of rows."""
    _, _, cut = ordered_cut(df, train_share, order_col)
    if cut is None:
        return df.withColumn("split", F.lit("dev"))
    return df.withColumn("split", F.when(F.col(order_col) <= F.lit(cut), "train").otherwise("dev"))
