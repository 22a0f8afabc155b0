"""Data-quality profiling of the review table: counts, missing values, numeric ranges.

Every profile is a global aggregate with map-side partial aggregation; several
measures share one pass where they read the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators.cleaning import normalize_missing
from hourglass.operators.duplicates import duplicate_counts
from hourglass.schema import NUMERIC_COLUMNS


def profiled_columns(df: DataFrame, exclude: tuple[str, ...] = ("row_id",)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def duplicate_rows(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows having an identical twin (every member counted) and the number of such groups."""
    return duplicate_counts(df, profiled_columns(df, (id_col,)), id_col)


def duplicate_users(df: DataFrame, key: str = "username") -> DataFrame:
    """Rows whose key already appeared on an earlier row; NULL keys form one value."""
    per_key = df.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("*")).cast("long").alias("duplicate_users"),
        F.count("*").cast("long").alias("distinct_users"),
    )


def rows_with_missing(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows with a NULL in any column but the id, after stripping and blank/NaN -> NULL."""
    norm = normalize_missing(df)
    any_null = F.lit(False)
    for c in profiled_columns(norm, (id_col,)):
        any_null = any_null | F.col(c).isNull()
    return norm.agg(F.count_if(any_null).cast("long").alias("rows_with_missing"))


def columns_with_missing(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per column with NULLs after stripping and blank/NaN -> NULL: column, missing_rows."""
    norm = normalize_missing(df)
    cols = profiled_columns(norm, (id_col,))
    wide = norm.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "missing_rows")
    return long.filter(F.col("missing_rows") > 0)


def _dtype_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def describe_numeric(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: count of values neither NULL nor NaN, their min and max, and type."""
    present = [c for c in columns if c in df.columns]
    aggs = []
    for c in present:
        v = F.col(c).cast("double")
        ok = F.when(~F.isnan(v), v)
        aggs += [
            F.count(ok).cast("long").alias(f"{c}__count"),
            F.min(ok).alias(f"{c}__min"),
            F.max(ok).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
                F.lit(_dtype_name(df.schema[c].dataType)).alias("dtype"),
            )
            for c in present
        ]
    )
    return wide.select(F.inline(rows))


def row_counts(raw: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Rows before and after cleaning, rows dropped, and ordered train/dev sizes.

    One pass: the cleaning filter is evaluated as a counted condition.
    """
    norm = normalize_missing(raw)
    from hourglass.operators.cleaning import missing_required

    kept = ~missing_required(norm)
    counted = norm.agg(F.count("*").alias("rows_before"), F.count_if(kept).alias("rows_after"))
    train = F.floor(F.col("rows_after") * F.lit(8) / F.lit(10)) if train_share == 0.8 else F.floor(
        F.col("rows_after") * F.lit(train_share)
    )
    return counted.select(
        F.col("rows_before").cast("long"),
        F.col("rows_after").cast("long"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_dropped"),
        train.cast("long").alias("train_rows"),
        (F.col("rows_after") - train).cast("long").alias("dev_rows"),
    )


def _table_profile(raw: DataFrame, id_col: str) -> DataFrame:
    """One aggregation pass over the raw table for every report measure but duplicates.

    Cleaning is evaluated as a per-row condition, so the 'after' ranges are
    conditional aggregates of the same pass.
    """
    from hourglass.operators.cleaning import missing_required

    norm = normalize_missing(raw)
    cols = profiled_columns(norm, (id_col,))
    kept = ~missing_required(norm)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    aggs = [
        F.count("*").alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(any_null).alias("rows_with_missing"),
    ]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in cols]
    numeric = [c for c in NUMERIC_COLUMNS if c in raw.columns]
    for c in numeric:
        # ``norm`` already holds NULL for NaN; strings are untouched here.
        v = F.col(c).cast("double")
        after = F.when(kept, v)
        aggs += [
            F.count(v).alias(f"before_count__{c}"),
            F.min(v).alias(f"before_min__{c}"),
            F.max(v).alias(f"before_max__{c}"),
            F.count(after).alias(f"after_count__{c}"),
            F.min(after).alias(f"after_min__{c}"),
            F.max(after).alias(f"after_max__{c}"),
        ]
    return norm.agg(*aggs)


def quality_report(spark: SparkSession, raw: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Before/after data-quality report in long form: (stage, metric, column, value).

    Stage 'before' holds table metrics (rows, duplicate_rows, duplicate_users,
    rows_with_missing, columns_with_missing, rows_dropped) and numeric ranges of
    the raw table; stage 'after' holds the cleaned row count and numeric ranges.
    Three passes: one wide aggregate, duplicate fingerprints, and usernames.
    """
    from hourglass.operators.cleaning import check_required

    check_required(raw)
    prof = _table_profile(raw, id_col).first()
    dup = duplicate_rows(raw, id_col).first()["duplicate_rows"]
    users = duplicate_users(raw).first()["duplicate_users"]
    cols = profiled_columns(raw, (id_col,))
    missing_cols = sum(1 for c in cols if prof[f"null__{c}"] > 0)
    rows = [
        ("before", "rows", "*", prof["rows_before"]),
        ("before", "duplicate_rows", "*", dup),
        ("before", "duplicate_users", "*", users),
        ("before", "rows_with_missing", "*", prof["rows_with_missing"]),
        ("before", "columns_with_missing", "*", missing_cols),
        ("before", "rows_dropped", "*", prof["rows_before"] - prof["rows_after"]),
        ("after", "rows", "*", prof["rows_after"]),
    ]
    for c in [c for c in NUMERIC_COLUMNS if c in raw.columns]:
        for stage in ("before", "after"):
            rows.append((stage, "count", c, prof[f"{stage}_count__{c}"]))
            rows.append((stage, "min", c, prof[f"{stage}_min__{c}"]))
            rows.append((stage, "max", c, prof[f"{stage}_max__{c}"]))
    typed = [(a, b, c, None if v is None else float(v)) for a, b, c, v in rows]
    return spark.createDataFrame(typed, "stage string, metric string, column string, value double")
