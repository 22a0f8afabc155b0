"""Cleaning: strip strings, blanks and NaN to NULL, drop rows missing required values.

All steps are projections and one filter, fused by Catalyst into a single
whole-stage-codegen pass over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.text import strip_white
from hourglass.schema import REQUIRED_COLUMNS


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip Python's white space from both ends of every string column."""
    strings = set(_string_columns(df))
    return df.select(*[strip_white(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings and NaN floats become NULL; all else is copied unchanged."""
    strings = set(_string_columns(df))
    floats = set(_float_columns(df))
    out = []
    for c in df.columns:
        if c in strings:
            out.append(F.nullif(F.col(c), F.lit("")).alias(c))
        elif c in floats:
            out.append(F.when(~F.isnan(F.col(c)), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def missing_required_columns(
    spark: SparkSession, df: DataFrame, required: list[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """One row per required column: its name and whether the schema has it."""
    present = set(df.columns)
    rows = [(c, c in present) for c in required]
    return spark.createDataFrame(rows, "column string, present boolean")


def check_required(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> None:
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"review table lacks required columns: {', '.join(absent)}")


def missing_required(df: DataFrame, required: list[str] = REQUIRED_COLUMNS):
    """Condition true when any required value is NULL (or NaN for float columns)."""
    floats = set(_float_columns(df))
    cond = F.lit(False)
    for c in required:
        miss = F.col(c).isNull()
        if c in floats:
            miss = miss | F.isnan(F.col(c))
        cond = cond | miss
    return cond


def drop_missing_required(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose required values are all present; nothing else changes."""
    check_required(df, required)
    return df.filter(~missing_required(df, required))


def normalize_missing(df: DataFrame) -> DataFrame:
    """strip_strings followed by blank_to_null: the cleaned value of every cell."""
    return blank_to_null(strip_strings(df))


def clean(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The cleaned review table.

    Strips strings, turns blanks and NaN into NULL and drops rows missing a
    required value.  Duplicates are kept; unknown columns pass through.  Raises
    ``ValueError`` naming any absent required column.
    """
    check_required(df, required)
    normalized = normalize_missing(df)
    return normalized.filter(~missing_required(normalized, required))
