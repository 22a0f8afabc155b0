"""Exact, linearly interpolated percentiles per group, without gathering a group in one task.

Spark's ``percentile`` aggregate merges every distinct value of a group into
one buffer on one task.  Here each group's percentiles are found by histogram
refinement, all groups at once:

1. one aggregation gives every group's count, minimum and maximum;
2. each pass counts the values of every (group, wanted rank) search range per
   bucket -- a partial aggregation, so a group holding a third of the rows is
   spread over all map tasks -- and a window over at most ``buckets`` rows per
   search keeps only the bucket holding the rank;
3. a search ends when its range holds a single value.

The search state is a DataFrame (one row per group and rank), checkpointed each
pass; nothing per group reaches the driver.

When a HyperLogLog sketch per group proves that no group has more than
``hourglass.percentile.maxDistinct`` distinct values (default 1,000,000), the
one-pass ``percentile`` aggregate is used instead: its per-group buffer holds
one entry per distinct value, so that bound caps it.  This is the usual case
(hours carry one decimal), and the refinement is the path beyond the bound.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import ensure_checkpoint_dir
from hourglass.operators.joins import join_lookup

BUCKETS = 1024
MAX_PASSES = 200
DEFAULT_MAX_DISTINCT = 1_000_000
# Relative error of the distinct-value sketch, and the margin kept for it.
SKETCH_RSD = 0.05
SKETCH_MARGIN = 1.25


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_s_{k}"])
    return cond


def _rank_plan(q: float) -> tuple[Column, Column, Column]:
    """(lower 1-based rank, upper rank, fraction) of the q-th percentile of n values."""
    h = (F.col("n") - 1).cast("double") * F.lit(q)
    f = F.floor(h)
    lo = (f + 1).cast("long")
    hi = F.least(f + 2, F.col("n")).cast("long")
    return lo, hi, (h - f)


def grouped_percentiles(
    df: DataFrame, keys: list[str], col: str, qs: list[float], names: list[str], buckets: int = BUCKETS
) -> DataFrame:
    """One row per group (NULL keys form a group): ``keys`` and one column per name in ``names``."""
    spark = df.sparkSession
    values = (
        df.select(*keys, F.col(col).cast("double").alias("_x"))
        .filter(F.col("_x").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    limit = int(spark.conf.get("hourglass.percentile.maxDistinct", str(DEFAULT_MAX_DISTINCT)))
    widest = (
        values.groupBy(*keys).agg(F.approx_count_distinct("_x", SKETCH_RSD).alias("_d")).agg(F.max("_d")).first()[0]
    )
    if widest is None or widest * SKETCH_MARGIN <= limit:
        return values.groupBy(*keys).agg(*[F.percentile("_x", q).alias(name) for q, name in zip(qs, names)])
    return _refine(values, keys, qs, names, buckets)


def _refine(values: DataFrame, keys: list[str], qs: list[float], names: list[str], buckets: int) -> DataFrame:
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    stats = (
        values.groupBy(*keys)
        .agg(F.count("*").alias("n"), F.min("_x").alias("_min"), F.max("_x").alias("_max"))
        .checkpoint(eager=True)
    )
    plans = [_rank_plan(q) for q in qs]
    ranks = F.array_distinct(F.array(*[r for lo, hi, _ in plans for r in (lo, hi)]))
    state = stats.select(
        *keys, F.explode(ranks).alias("_r"), F.col("_min").alias("_lo"), F.col("_max").alias("_hi"),
        F.lit(0).cast("long").alias("_below"),
    ).checkpoint(eager=True)
    for _ in range(MAX_PASSES):
        open_ = state.filter(F.col("_lo") < F.col("_hi"))
        if open_.limit(1).count() == 0:
            break
        done = state.filter(F.col("_lo") >= F.col("_hi"))
        search = open_.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_r", "_lo", "_hi", "_below")
        inside = join_lookup(values, search, _null_safe_on(values, search, keys), "inner").filter(
            (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
        )
        span = F.col("_hi") - F.col("_lo")
        bucket = F.least(
            F.greatest(F.floor((F.col("_x") - F.col("_lo")) / span * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)
        ).cast("int")
        hist = inside.groupBy(*keys, "_r", "_below", bucket.alias("_b")).agg(
            F.count("*").alias("_c"), F.min("_x").alias("_blo"), F.max("_x").alias("_bhi")
        )
        per_search = Window.partitionBy(*keys, "_r").orderBy("_b")
        running = hist.withColumn("_cum", F.sum("_c").over(per_search.rowsBetween(Window.unboundedPreceding, 0)))
        chosen = running.filter(
            (F.col("_below") + F.col("_cum") >= F.col("_r")) & (F.col("_below") + F.col("_cum") - F.col("_c") < F.col("_r"))
        ).select(
            *keys, "_r", F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi"),
            (F.col("_below") + F.col("_cum") - F.col("_c")).alias("_below"),
        )
        state = done.unionByName(chosen).checkpoint(eager=True)
    else:
        raise RuntimeError("grouped percentiles did not converge")
    # Value at each rank, then interpolate per percentile.
    found = state.select(*keys, "_r", F.col("_lo").alias("_v"))
    by_group = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_m"))
    # ``_m`` holds at most two entries per percentile.
    stats_side = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "n")
    joined = by_group.join(stats_side, _null_safe_on(by_group, stats_side, keys), "inner")
    out = [F.col(k) for k in keys]
    for (lo, hi, frac), name in zip(plans, names):
        v_lo = F.element_at(F.col("_m"), lo)
        v_hi = F.element_at(F.col("_m"), hi)
        out.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    result = joined.select(*out)
    values.unpersist()
    return result


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two per-group tables on ``keys``, NULL keys matching NULL keys."""
    renamed = right.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    joined = left.join(renamed, _null_safe_on(left, renamed, keys), "inner")
    return joined.drop(*[f"_s_{k}" for k in keys])

