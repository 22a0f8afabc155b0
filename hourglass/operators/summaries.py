"""Grouped summaries of cleaned reviews: per product, per reviewer, per year.

All are ``groupBy`` aggregations with partial aggregation before the shuffle, so
a product holding a large share of the rows is reduced on each mapper first.
Exact per-group percentiles come from
:func:`hourglass.operators.grouped_percentiles.grouped_percentiles`, which
never gathers a group's values in one task, and are joined to the other
per-group measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.text import text_length
from hourglass.functions.values import extract_year
from hourglass.operators.grouped_percentiles import grouped_percentiles, join_groups


def product_hours_summary(clean: DataFrame) -> DataFrame:
    rows = clean.filter(F.col("product_id").isNotNull())
    measures = rows.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("username").alias("distinct_users"),
        F.avg("hours").alias("mean_hours"),
        F.avg(F.col("early_access").cast("double")).alias("early_access_share"),
    )
    median = grouped_percentiles(rows, ["product_id"], "hours", [0.5], ["median_hours"])
    return join_groups(measures, median, ["product_id"]).select(
        "product_id", "reviews", "distinct_users", "median_hours", "mean_hours", "early_access_share"
    )


def user_review_counts(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("username").isNotNull())
        .withColumn("year", extract_year("date"))
        .groupBy("username")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.sum("hours").alias("total_hours"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def yearly_hours_profile(clean: DataFrame) -> DataFrame:
    rows = clean.withColumn("year", extract_year("date")).withColumn("length", text_length("text"))
    measures = rows.groupBy("year").agg(
        F.count("*").alias("reviews"),
        F.avg(F.col("early_access").cast("double")).alias("early_access_share"),
        F.avg("length").alias("mean_length"),
    )
    pct = grouped_percentiles(rows, ["year"], "hours", [0.5, 0.9], ["median_hours", "p90_hours"])
    return join_groups(measures, pct, ["year"]).select(
        "year", "reviews", "early_access_share", "median_hours", "p90_hours", "mean_length"
    )


def approx_distinct_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cleaned row count and a HyperLogLog++ estimate of distinct non-NULL usernames."""
    return clean.agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("username", rsd).cast("long").alias("distinct_users"),
    )


def approx_hours_percentile(clean: DataFrame, q: float = 0.9, accuracy: int = 1000) -> DataFrame:
    """Approximate percentile (rank error about 1/accuracy) of hours; one of the hours values."""
    return clean.agg(F.percentile_approx("hours", q, accuracy).alias("p90"))


def approx_product_percentiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per product: exact review count and approximate p50 and p90 of hours, in one pass."""
    return (
        clean.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviews"),
            F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("product_id", "reviews", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def repeated_user_product_pairs(clean: DataFrame) -> DataFrame:
    """(user, product) pairs with two or more cleaned rows, with hours range and identity flag.

    ``identical`` is true when every column apart from ``row_id`` holds one value
    across the pair's rows (NULL on all of them counts as one value).
    """
    data_cols = [c for c in clean.columns if c not in ("row_id", "username", "product_id")]
    same = F.lit(True)
    aggs = [F.count("*").alias("reviews"), F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours")]
    for c in data_cols:
        aggs += [F.count(c).alias(f"_{c}_n"), F.min(c).alias(f"_{c}_lo"), F.max(c).alias(f"_{c}_hi")]
        same = same & (
            (F.col(f"_{c}_n") == 0)
            | ((F.col(f"_{c}_n") == F.col("reviews")) & (F.col(f"_{c}_lo") == F.col(f"_{c}_hi")))
        )
    return (
        clean.filter(F.col("username").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("username", "product_id")
        .agg(*aggs)
        .filter(F.col("reviews") > 1)
        .select("username", "product_id", "reviews", "min_hours", "max_hours", same.alias("identical"))
    )


def early_access_profile(clean: DataFrame) -> DataFrame:
    """Reviews written in early access against the rest: volume, hours percentiles, length."""
    measures = clean.groupBy("early_access").agg(
        F.count("*").alias("reviews"),
        F.avg(text_length("text")).alias("mean_length"),
        F.count_distinct("product_id").alias("products"),
    )
    pct = grouped_percentiles(clean, ["early_access"], "hours", [0.5, 0.9], ["median_hours", "p90_hours"])
    return join_groups(measures, pct, ["early_access"]).select(
        "early_access", "reviews", "median_hours", "p90_hours", "mean_length", "products"
    )


def class_length_profile(labelled: DataFrame) -> DataFrame:
    """Per (split, hours_class): rows, mean and median text length, early-access share."""
    rows = labelled.withColumn("_len", text_length("text"))
    keys = ["split", "hours_class"]
    measures = rows.groupBy(*keys).agg(
        F.count("*").alias("reviews"),
        F.avg("_len").alias("mean_length"),
        F.avg(F.col("early_access").cast("double")).alias("early_access_share"),
    )
    median = grouped_percentiles(rows, keys, "_len", [0.5], ["median_length"])
    return join_groups(measures, median, keys).select(
        *keys, "reviews", "mean_length", "median_length", "early_access_share"
    )
