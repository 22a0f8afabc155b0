"""Ingest and export jobs: raw literal lines to a typed table, cleaned JSON lines.

Outputs go under the shared checkpoint folder: each run writes a new folder,
and the prepared data set is published once complete so reruns find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.config import fresh_dir
from hourglass.operators import cleaning
from hourglass.plans.review_jobs import cleaned_reviews, write_quality_report
from hourglass.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from hourglass.sources import literal_lines
from hourglass.sources.jsonl import read_jsonl, recompress_jsonl, write_jsonl
from hourglass.sources.tables import read_review_lines, table_path
from hourglass.storage import base_dir, latest, new_attempt, publish


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw review files (never executing them) into a typed table in file order."""
    out = fresh_dir(spark, "ingest")
    literal_lines.ingest(spark, read_review_lines(spark, data_dir), out)
    return literal_lines.read_ingested(spark, out)


def prepare_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned review data set once from raw files.

    Ingest, clean, write the quality report, then write cleaned JSON lines.  The
    whole attempt goes to a new folder that is published only once complete
    (:mod:`hourglass.storage`): a rerun that finds a published attempt writes
    nothing; a run stopped earlier left an unpublished folder, so the next run
    starts a new attempt and nothing partial is ever read.
    """
    base = base_dir(spark, "prepared", table_path(data_dir, "review_lines"))
    done = latest(spark, base)
    if done is None:
        out = new_attempt(base)
        literal_lines.ingest(spark, read_review_lines(spark, data_dir), f"{out}/ingest")
        parsed = literal_lines.read_ingested(spark, f"{out}/ingest").select(*REVIEW_COLUMNS)
        write_quality_report(spark, parsed, f"{out}/quality_report")
        write_jsonl(cleaning.clean(parsed), f"{out}/clean")
        publish(spark, base, out)
        done = out
    return read_jsonl(spark, f"{done}/clean", REVIEW_SCHEMA)


def export_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned reviews as JSON lines and read them back with the declared schema."""
    out = fresh_dir(spark, "export")
    write_jsonl(cleaned_reviews(spark, data_dir), out)
    return read_jsonl(spark, out, REVIEW_SCHEMA)


def recompress(spark: SparkSession, source: str) -> DataFrame:
    """Validate a JSON-lines folder and write it gzip-compressed into a new folder."""
    return recompress_jsonl(spark, source, fresh_dir(spark, "recompressed"))


def ingest_raw_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest a folder of raw review files (gzip or plain text, one dict literal per line)."""
    out = fresh_dir(spark, "ingest")
    literal_lines.ingest(spark, literal_lines.read_raw_files(spark, raw_dir), out)
    return literal_lines.read_ingested(spark, out)


def ingest_raw_archive(spark: SparkSession, archive: str, out: str | None = None) -> DataFrame:
    """Ingest one large gzip file of raw reviews into a typed table in file order.

    ``out`` (by default a new folder) then holds the table, the bad lines and the counts of both.
    """
    out = out or fresh_dir(spark, "ingest")
    literal_lines.ingest_numbered(spark, literal_lines.read_raw_archive(spark, archive), out)
    return literal_lines.read_ingested(spark, out).select(*REVIEW_COLUMNS)
