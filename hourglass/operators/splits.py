"""Sampling and splitting of the review table.

Random choices come from a seeded hash of the row key (see
:func:`hourglass.functions.values.seeded_unit`), so a split or sample depends
only on the data and the seed -- never on partitioning or task retries -- and
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.values import extract_year, seeded_unit


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = 42, key: str | None = "row_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With a key the choice depends only on key and seed; without one Spark's
    seeded sampling is used, which also depends on partitioning.
    """
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    return df.filter(seeded_unit(key, seed, "sample") < F.lit(fraction))


def random_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42, key: str | None = "row_id"
) -> DataFrame:
    """Tag each row 'train' or 'dev' independently, with probabilities ``weights``.

    Without a key, Spark's ``randomSplit`` makes the two parts.
    """
    if key is None:
        train, dev = df.randomSplit(list(weights), seed)
        return train.withColumn("split", F.lit("train")).unionByName(dev.withColumn("split", F.lit("dev")))
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn(
        "split", F.when(seeded_unit(key, seed, "split") < F.lit(share), "train").otherwise("dev")
    )


def assign_folds(df: DataFrame, folds: int = 3, seed: int = 42, key: str = "row_id", name: str = "fold") -> DataFrame:
    """Seeded fold number in [0, folds) per row, independent of the split and the sample."""
    return df.withColumn(name, F.floor(seeded_unit(key, seed, "fold") * F.lit(folds)).cast("int"))


def with_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("year", extract_year(date_col))


def year_split(df: DataFrame, last_early_year: int = 2014, date_col: str = "date") -> DataFrame:
    """Tag rows 'early' (year <= cut) or 'late' (year > cut); rows without a year are dropped."""
    dated = with_year(df, date_col).filter(F.col("year").isNotNull())
    return dated.withColumn("era", F.when(F.col("year") <= F.lit(last_early_year), "early").otherwise("late"))
