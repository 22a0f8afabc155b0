"""Evaluation aggregates: accuracy, error direction and RMSE, each in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_metrics(df: DataFrame, pred: str, label: str) -> DataFrame:
    """rows, accuracy, under_share (pred < label), over_share (pred > label)."""
    n = F.count("*")
    return df.agg(
        n.alias("rows"),
        F.try_divide(F.count_if(F.col(pred) == F.col(label)), n).alias("accuracy"),
        F.try_divide(F.count_if(F.col(pred) < F.col(label)), n).alias("under_share"),
        F.try_divide(F.count_if(F.col(pred) > F.col(label)), n).alias("over_share"),
    )


def drop_invalid_predictions(df: DataFrame, pred: str, label: str) -> DataFrame:
    """Rows whose prediction and label are both present and not NaN.

    Comparisons with NaN are true in Spark (NaN sorts above every number), so
    this must run before counting under- and over-predictions.
    """
    ok = F.lit(True)
    for c in (pred, label):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(ok)


def regression_metrics(df: DataFrame, pred: str, label: str) -> DataFrame:
    """rows, rmse, under_share, over_share over rows whose prediction and label are valid."""
    valid = drop_invalid_predictions(df, pred, label)
    n = F.count("*")
    diff = F.col(pred) - F.col(label)
    return valid.agg(
        n.alias("rows"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.try_divide(F.count_if(F.col(pred) < F.col(label)), n).alias("under_share"),
        F.try_divide(F.count_if(F.col(pred) > F.col(label)), n).alias("over_share"),
    )
