"""Continuous handling of scoring requests: de-duplication, scoring, hourly counts.

Requests land in a folder in arrival order.  Both jobs drop every ``request_id`` seen
before, however late the copy, with the state-store ``dropDuplicates``:

* scoring joins the static dictionaries and factor tables of the saved recommender and
  writes through an exactly-once file sink, whose commit log lists only files of
  committed batches;
* hourly counts have no watermark, as requests may arrive months late.  Each batch writes
  its counts per hour and user; once a run has taken in what has landed, they are added
  up and published as one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.schema import REQUEST_SCHEMA
from hourglass.storage import latest, new_attempt, publish
from hourglass.streaming.batches import read_batches, write_batch

PARTIAL_COUNTS = "window_start timestamp, username string, requests bigint"


def request_stream(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(landing)


def _run_to_files(stream: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def scored_requests(stream: DataFrame, recommender) -> DataFrame:
    """Each request id once, scored; requests whose user or product lacks factors are dropped."""
    unique = stream.dropDuplicates(["request_id"])
    return recommender.score(unique).select("request_id", "username", "product_id", "requested_at", "prediction")


def run_scoring(spark: SparkSession, landing: str, out: str, checkpoint: str, recommender) -> None:
    """Score everything now in ``landing`` with ``recommender`` (loaded once, before the stream)."""
    _run_to_files(scored_requests(request_stream(spark, landing), recommender), out, checkpoint)


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def counts_per_user(requests: DataFrame) -> DataFrame:
    """Requests per whole UTC hour of request time and user."""
    hour = F.window("requested_at", "1 hour")["start"].alias("window_start")
    return requests.groupBy(hour, "username").agg(F.count("*").alias("requests"))


def counts_per_hour(partial: DataFrame) -> DataFrame:
    """Requests and distinct non-NULL users per hour, from counts that several batches may hold."""
    users = partial.groupBy("window_start", "username").agg(F.sum("requests").alias("requests"))
    return users.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.count("username").alias("users"))


def run_hourly_counts(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Count everything now in ``landing``, each request id once, and publish the hours anew."""
    query = (
        request_stream(spark, landing)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(lambda batch, number: write_batch(counts_per_user(batch), f"{out}/partial", number))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    hours = new_attempt(out)
    counts_per_hour(read_batches(spark, f"{out}/partial", PARTIAL_COUNTS)).write.parquet(hours)
    publish(spark, out, hours)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per hour, as the last completed run left them."""
    return spark.read.parquet(latest(spark, out))
