"""Exact detection and removal of repeated rows, shuffling fingerprints instead of rows.

Grouping by every column of the review table would shuffle every review text.
Instead each row gets a 128-bit fingerprint (two independent 64-bit hashes);
grouping the fingerprints finds candidate groups cheaply, and only candidate rows
(about the repeated share of the table) are grouped by their full values, which
keeps the answer exact even if two different rows ever shared a fingerprint.
Candidate grouping is a partial (map-side) aggregation, so a copy group holding a
large share of the table is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators.joins import join_lookup


def _normalized(df: DataFrame, col: str) -> Column:
    # Values that group equal must hash equal: -0.0 groups with 0.0 and every
    # NaN with every other NaN.
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).when(F.isnan(c), F.lit(float("nan"))).otherwise(c.cast("double"))
    return c


def fingerprint(df: DataFrame, cols: list[str]) -> Column:
    """128-bit fingerprint of ``cols``; NULLs are tagged so column positions matter."""
    parts = []
    for c in cols:
        parts.append(F.col(c).isNull())
        parts.append(_normalized(df, c))
    return F.struct(
        F.xxhash64(F.lit("hourglass:a"), *parts).alias("h1"),
        F.xxhash64(F.lit("hourglass:b"), *parts).alias("h2"),
    )


def _candidates(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with a ``_fp`` column, fingerprints seen on two or more rows)."""
    tagged = df.withColumn("_fp", fingerprint(df, cols))
    repeated = tagged.groupBy("_fp").count().filter(F.col("count") > 1).select("_fp")
    return tagged, repeated


def exact_groups(df: DataFrame, cols: list[str], id_col: str = "row_id", with_ids: bool = False) -> DataFrame:
    """Groups of two or more rows equal in ``cols`` (NULL = NULL, NaN = NaN).

    One row per group: the group values, ``copies``, ``first_id`` (smallest
    ``id_col``) and, with ``with_ids``, ``ids`` (all member ids ascending).
    """
    tagged, repeated = _candidates(df, cols)
    members = join_lookup(tagged, repeated, "_fp", "left_semi")
    aggs = [F.count("*").alias("copies"), F.min(id_col).alias("first_id")]
    if with_ids:
        aggs.append(F.sort_array(F.collect_list(id_col)).alias("ids"))
    return members.groupBy("_fp", *cols).agg(*aggs).filter(F.col("copies") > 1).drop("_fp")


def duplicate_counts(df: DataFrame, cols: list[str], id_col: str = "row_id") -> DataFrame:
    """One row: rows belonging to a group of identical rows, and the number of groups."""
    groups = exact_groups(df, cols, id_col)
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count("*").cast("long").alias("groups"),
    )


def drop_duplicates_first(df: DataFrame, cols: list[str], id_col: str = "row_id") -> DataFrame:
    """Keep the row with the smallest ``id_col`` of each group of rows equal in ``cols``.

    Rows whose fingerprint is unique pass straight through; repeated rows are
    rebuilt from their group key and smallest id, so no join back is needed.
    """
    tagged, repeated = _candidates(df, cols)
    singles = join_lookup(tagged, repeated, "_fp", "left_anti").drop("_fp")
    members = join_lookup(tagged, repeated, "_fp", "left_semi")
    firsts = members.groupBy("_fp", *cols).agg(F.min(id_col).alias(id_col)).drop("_fp")
    return singles.unionByName(firsts).select(*df.columns)
