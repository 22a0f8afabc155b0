"""A review table that takes in deliveries, each once and as a whole.

Every state of the table is a folder of its own, published when it is complete
(:mod:`hourglass.storage`), with the list of the sources merged so far.  A run that
stops part-way leaves the previous state; one that repeats a delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.joins import join_lookup
from hourglass.storage import latest, new_attempt, publish

KEYS = ["username", "product_id"]


def latest_reviews(rows: DataFrame) -> DataFrame:
    """``rows`` without those whose user reviewed the product again later.

    Order is that of ``delivery``, then ``row_id``, which together are unique.  Rows
    without user or product replace nothing and all stay.  Only keys and positions are
    shuffled; the rows themselves meet just the list of replaced ones.
    """
    places = rows.filter(F.col("username").isNotNull() & F.col("product_id").isNotNull())
    places = places.select(*KEYS, F.struct("delivery", "row_id").alias("place"))
    last = places.groupBy(*KEYS).agg(F.max("place").alias("last"), F.count("*").alias("rows")).filter("rows > 1")
    replaced = places.join(last, KEYS).filter("place < last").select("place.delivery", "place.row_id")
    return join_lookup(rows, replaced, ["delivery", "row_id"], "left_anti")


class ReviewStore:
    """The published states of a review table under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _rows(self) -> DataFrame | None:
        state = latest(self.spark, self.base)
        return None if state is None else self.spark.read.parquet(f"{state}/reviews")

    def read(self) -> DataFrame | None:
        """The newest complete table, with each row's ``source``; None before the first."""
        rows = self._rows()
        return None if rows is None else rows.drop("delivery")

    def sources(self) -> list[str]:
        """What has been merged so far, in order."""
        state = latest(self.spark, self.base)
        if state is None:
            return []
        merged = self.spark.read.parquet(f"{state}/sources").orderBy("delivery").collect()
        return [row["source"] for row in merged]

    def _publish(self, rows: DataFrame, sources: list[str]) -> None:
        state = new_attempt(self.base)
        latest_reviews(rows).write.parquet(f"{state}/reviews")
        merged = self.spark.createDataFrame(list(enumerate(sources)), "delivery int, source string")
        merged.coalesce(1).write.parquet(f"{state}/sources")
        publish(self.spark, self.base, state)

    def create(self, reviews: DataFrame, source: str) -> None:
        self._publish(reviews.select(F.lit(source).alias("source"), F.lit(0).alias("delivery"), "*"), [source])

    def merge(self, reviews: DataFrame, source: str) -> None:
        """Take in ``reviews`` (the table's columns, unique ``row_id``) unless ``source`` was merged before."""
        sources = self.sources()
        if source in sources:
            return
        new = reviews.select(F.lit(source).alias("source"), F.lit(len(sources)).alias("delivery"), "*")
        self._publish(self._rows().unionByName(new), [*sources, source])
