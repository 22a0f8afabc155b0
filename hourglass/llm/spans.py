"""Half-open spans ``[begin, end)`` kept as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, begin, end`` with overlapping and touching spans of equal keys made one.

    The keys must name a document, so that a window holds no more spans than a
    document can have.
    """
    in_order = Window.partitionBy(*keys).orderBy("begin", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(*keys, "begin", "end")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("begin") > reach, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("opens").over(in_order))
        .groupBy(*keys, "stretch")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .drop("stretch")
    )
