"""Binary files written and read by Spark, in any store that Spark can reach.

Tasks hand over binary rows; each partition becomes one file, committed by Spark's own
protocol, so that a repeated task leaves no second copy.  Spark's text writer puts a
separator behind every row, so a format needs one that its readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, path: str, separator: str) -> None:
    """Writes the one binary column of ``rows``, each followed by ``separator``, a file per partition."""
    (column,) = rows.columns
    rows.select(F.col(column).cast("string")).write.option("lineSep", separator).text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``(part, content)``: every file's number and bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    part = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("bigint")
    return files.filter("length > 0").select(part.alias("part"), "content")
