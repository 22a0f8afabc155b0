"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourglass.config import fresh_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    Costly results that several later steps read are computed once, and survive
    the loss of executors.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
