"""Exactly-once micro-batch sinks for ``foreachBatch``.

A micro-batch may run again after a failure, with the same ``batch_id`` and the
same input rows.  Every sink here writes a batch's rows into its own
``batch_id=N`` partition with dynamic partition overwrite, so a replay replaces
its earlier attempt instead of adding to it.  State that later batches need
(lines already counted, request ids already seen) is read back from the
partitions of earlier batches only, which keeps a replay's view identical to
the first attempt's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.storage import read_if_present


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when there are none yet)."""
    full_schema = f"{schema}, batch_id bigint"
    df = read_if_present(spark, path, full_schema)
    if df is None:
        return spark.createDataFrame([], full_schema)
    return df.filter(F.col("batch_id") < F.lit(batch_id))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")
