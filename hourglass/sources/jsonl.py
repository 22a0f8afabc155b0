"""JSON-lines sinks and sources, and the validate-and-gzip rewrite of a JSON-lines folder.

Line order matters to users of these files.  Spark reads text files split by
split, not in name order, so :func:`ordered_lines` recovers file order from each
line's file path, split start and position inside its split, and numbers lines
with :func:`hourglass.operators.ordering.with_position` (no single-task sort).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.executor import ship_by_value
from hourglass.operators.ordering import with_position

ship_by_value(__name__)


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN is not JSON: write it as null."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in floats else F.col(c) for c in df.columns])


def json_line(df: DataFrame) -> Column:
    """One JSON object per row, every column present, NULL written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> str:
    """Write JSON lines with explicit nulls; Spark's ``_SUCCESS`` marks a complete folder."""
    writer = nan_to_null(df).write.mode(mode).option("ignoreNullFields", False)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON lines with a declared schema, or infer one when ``schema`` is None.

    A declared schema saves the extra full pass that inference costs.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of every line of the text files in ``path``, line_no from 1 in file order.

    Part files are in the order of their numbers, which outgrow their five digits; others go by name.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.expr(r"try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1) as bigint)").alias("_part"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = with_position(raw, ["_part", "_file", "_start", "_seq"], "_pos")
    return numbered.select((F.col("_pos") + 1).alias("line_no"), "line")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _check_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes (line_no, line) on, and fails at a line that isn't exactly one JSON value."""
    for batch in batches:
        for number, line in zip(batch.column(0), batch.column(1)):
            try:
                json.loads(line.as_py(), parse_constant=_refuse)
            except ValueError as error:
                raise ValueError(f"line {number} is not JSON: {error}") from None
        yield batch


def recompress_jsonl(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check every line of ``source`` is one JSON value, then write it gzip-compressed in order.

    A bad line raises inside the write, so the job fails and the target gets no
    ``_SUCCESS`` marker (nothing that looks complete).  Returns the written lines
    read back, numbered from 1.
    """
    lines = ordered_lines(spark, source)
    checked = lines.mapInArrow(_check_lines, lines.schema)
    checked.orderBy("line_no").select("line").write.mode("errorifexists").option("compression", "gzip").text(target)
    return ordered_lines(spark, target)
