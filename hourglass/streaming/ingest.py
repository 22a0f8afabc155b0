"""Continuous ingest of raw review files and per-file quality counts.

Raw files land in a folder as they arrive (whole files, in file-name order).
Each micro-batch parses its files exactly like the batch ingest; ``row_id``
continues from the number of lines of all earlier batches, so after every file
has arrived the ingested table equals the batch result.  Parsed rows and bad
lines go to per-batch partitions (see :mod:`hourglass.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.ordering import with_position
from hourglass.schema import INGESTED_SCHEMA, LINES_SCHEMA
from hourglass.sources.literal_lines import parse_lines
from hourglass.streaming.batches import earlier_batches, read_batches, write_batch

PROGRESS_SCHEMA = "lines bigint"
PARSED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INGESTED_SCHEMA.fields)
QUARANTINE_DDL = "file_name string, line_no bigint, line string, error string"
QUALITY_DDL = "file_name string, lines bigint, parsed bigint, bad bigint, repeated bigint"
SEEN_DDL = "h1 bigint, h2 bigint"


def line_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The raw-line files of ``landing`` (partitioned by file_name) as a stream."""
    return spark.readStream.schema(LINES_SCHEMA).parquet(landing)


def _numbered(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    done = earlier_batches(spark, f"{out}/progress", batch_id, PROGRESS_SCHEMA)
    base = done.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    numbered = with_position(batch, ["file_name", "line_no"], "_pos")
    return numbered.withColumn("row_id", F.col("_pos") + F.lit(int(base))).drop("_pos")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    numbered = _numbered(spark, batch, out, batch_id)
    parsed = parse_lines(numbered).persist()
    write_batch(parsed.filter(F.col("error").isNull()).select(*[f.name for f in INGESTED_SCHEMA.fields]), f"{out}/parsed", batch_id)
    write_batch(parsed.filter(F.col("error").isNotNull()).select("file_name", "line_no", "line", "error"), f"{out}/quarantine", batch_id)
    # Progress last: a batch counts as done for later batches once its rows are written.
    write_batch(parsed.agg(F.count("*").alias("lines")), f"{out}/progress", batch_id)
    parsed.unpersist()


def run_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Process every file now in ``landing``, resuming from ``checkpoint``."""
    query = (
        line_stream(spark, landing)
        .writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/parsed", PARSED_DDL)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_DDL)


# --- per-file quality -----------------------------------------------------------


def _line_key(col: str = "line"):
    return F.xxhash64(F.lit("line:a"), F.col(col)), F.xxhash64(F.lit("line:b"), F.col(col))


def quality_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Per file: lines, parsed, bad, and lines whose exact text occurred earlier in file order.

    Earlier occurrences are found through a 128-bit key of the line text: within
    the batch by the first (file_name, line_no) per key, across batches by the
    keys earlier batches saw.
    """
    h1, h2 = _line_key()
    numbered = _numbered(spark, batch, out, batch_id)
    status = parse_lines(numbered).select("row_id", "error")
    parsed = numbered.withColumn("h1", h1).withColumn("h2", h2).join(status, "row_id")
    firsts = parsed.groupBy("h1", "h2").agg(F.min("row_id").alias("_first"))
    seen = earlier_batches(spark, f"{out}/seen", batch_id, SEEN_DDL).select("h1", "h2").withColumn("_seen", F.lit(True))
    marked = parsed.join(firsts, ["h1", "h2"]).join(seen, ["h1", "h2"], "left")
    repeated = F.col("_seen").isNotNull() | (F.col("row_id") > F.col("_first"))
    counts = marked.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("error").isNull()).alias("parsed"),
        F.count_if(F.col("error").isNotNull()).alias("bad"),
        F.count_if(repeated).alias("repeated"),
    )
    write_batch(counts, f"{out}/quality", batch_id)
    write_batch(firsts.join(seen, ["h1", "h2"], "left_anti").select("h1", "h2"), f"{out}/seen", batch_id)
    write_batch(parsed.agg(F.count("*").alias("lines")), f"{out}/progress", batch_id)


def run_quality(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    query = (
        line_stream(spark, landing)
        .writeStream.foreachBatch(lambda df, bid: quality_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_quality(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quality", QUALITY_DDL)

