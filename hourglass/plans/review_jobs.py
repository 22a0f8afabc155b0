"""Jobs over the review table: cleaning, profiling, splits and grouped summaries.

Each job takes ``(spark, data_dir)`` -- the folder holding ``reviews.parquet`` --
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import fresh_dir
from hourglass.functions.text import text_length as length_of
from hourglass.functions.values import extract_year as year_of
from hourglass.functions.values import log_hours as log2_plus_one
from hourglass.operators import cleaning, duplicates, ordering, profiling, splits, summaries
from hourglass.schema import DATA_COLUMNS
from hourglass.sources.tables import read_reviews


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir)


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table (no side effects)."""
    return cleaning.clean(read_reviews(spark, data_dir))


def write_quality_report(spark: SparkSession, raw: DataFrame, out: str) -> str:
    profiling.quality_report(spark, raw).coalesce(1).write.mode("errorifexists").parquet(out)
    return out


# --- cleaning -----------------------------------------------------------------


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_strings(read_reviews(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.blank_to_null(read_reviews(spark, data_dir))


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.missing_required_columns(spark, read_reviews(spark, data_dir))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_required(read_reviews(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews; also writes the before/after quality report as a table."""
    raw = read_reviews(spark, data_dir)
    cleaning.check_required(raw)
    write_quality_report(spark, raw, fresh_dir(spark, "quality_report"))
    return cleaning.clean(raw)


# --- profiling ----------------------------------------------------------------


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.row_counts(read_reviews(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(read_reviews(spark, data_dir))


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_users(read_reviews(spark, data_dir))


def rows_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rows_with_missing(read_reviews(spark, data_dir))


def columns_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.columns_with_missing(read_reviews(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_reviews(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report, written as a table and returned as read back."""
    out = fresh_dir(spark, "quality_report")
    write_quality_report(spark, read_reviews(spark, data_dir), out)
    return spark.read.parquet(out)


# --- duplicates ---------------------------------------------------------------


def drop_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_reviews(spark, data_dir)
    return duplicates.drop_duplicates_first(raw, [c for c in raw.columns if c != "row_id"])


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_reviews(spark, data_dir)
    groups = duplicates.exact_groups(raw, [c for c in raw.columns if c != "row_id"], with_ids=True)
    return groups.select(
        F.col("first_id").alias("first_row_id"), F.col("copies").cast("long"), F.col("ids").alias("row_ids")
    )


def repeated_user_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.repeated_user_product_pairs(cleaned_reviews(spark, data_dir))


# --- row-level functions ------------------------------------------------------


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir).select("row_id", year_of("date").alias("year"))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_reviews(spark, data_dir).select("row_id", length_of("text").alias("length"))


def log_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_reviews(spark, data_dir).select("row_id", "hours", log2_plus_one("hours").alias("log_hours"))


# --- ordering and splits ------------------------------------------------------


def head_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return ordering.head_rows(read_reviews(spark, data_dir), n)


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews with the ordered 80/20 ``split`` column."""
    return ordering.ordered_split(cleaned_reviews(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_reviews(spark, data_dir).select("row_id", "split")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.sample_rows(cleaned_reviews(spark, data_dir), 0.05, 42).select("row_id")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.random_split(cleaned_reviews(spark, data_dir), (0.8, 0.2), 42).select("row_id", "split")


def year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.year_split(cleaned_reviews(spark, data_dir), 2014).select("row_id", "year", "era")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_reviews(spark, data_dir).filter(F.col("split") == "train").drop("split")


def exact_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ordering.exact_percentiles(train_rows(spark, data_dir), "hours", [0.5, 0.8, 0.9])
    return spark.createDataFrame([(p[0.5], p[0.8], p[0.9])], "p50 double, p80 double, p90 double")


def trim_by_percentile(train: DataFrame, q: float) -> tuple[DataFrame, float]:
    """Train rows with hours at most their exact q-th percentile, and that cut-off."""
    cut = ordering.exact_percentiles(train, "hours", [q])[q]
    return train.filter(F.col("hours") <= F.lit(cut)), cut


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = trim_by_percentile(train_rows(spark, data_dir), 0.9)
    return kept.select(*(["row_id"] + DATA_COLUMNS))


# --- grouped summaries --------------------------------------------------------


def product_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.product_hours_summary(cleaned_reviews(spark, data_dir))


def user_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_review_counts(cleaned_reviews(spark, data_dir))


def yearly_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_hours_profile(cleaned_reviews(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_distinct_users(cleaned_reviews(spark, data_dir))


def approx_hours_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_hours_percentile(cleaned_reviews(spark, data_dir))


def approx_product_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_product_percentiles(cleaned_reviews(spark, data_dir))



def early_access_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do early-access reviews differ in playtime and length from the rest?"""
    return summaries.early_access_profile(cleaned_reviews(spark, data_dir))
