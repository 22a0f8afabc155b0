"""Joins against model and lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import broadcast_max_rows


def fits_broadcast(small: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``small`` has at most ``max_rows`` rows.

    One distributed count (partial counts per task, summed once).  A
    ``limit(n).count()`` would instead gather up to n rows per partition into a
    single task, which on a large table is most of the table.
    """
    limit = max_rows if max_rows is not None else broadcast_max_rows(small.sparkSession)
    return small.count() <= limit


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only when its size is proven small.

    Above the limit the join is a shuffle join; adaptive execution then splits
    skewed keys (``spark.sql.adaptive.skewJoin.enabled``).
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
