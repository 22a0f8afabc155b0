"""Scalar column expressions: years, log targets and seeded pseudo-random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.functions.text import strip_white


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_year(date: Column | str) -> Column:
    """Integer year from the first four characters of a date string.

    The date is stripped of surrounding white space first.  Anything but four
    ASCII digits at the start (NULL, ``n/a``, ``Posted 05-03``) gives NULL.
    """
    head = F.substring(strip_white(_c(date)), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def log_hours(hours: Column | str) -> Column:
    """log2(hours + 1), the regression and recommender target."""
    return F.log2(_c(hours) + F.lit(1.0))


def hours_from_log(pred: Column | str) -> Column:
    """2^max(p, 0) - 1: a log-space prediction back in hours, never negative.

    NULL and NaN predictions give NULL (``greatest`` would otherwise turn NULL into 0).
    """
    p = _c(pred)
    return F.when(p.isNotNull() & ~F.isnan(p), F.pow(F.lit(2.0), F.greatest(p, F.lit(0.0))) - F.lit(1.0))


def seeded_unit(key: Column | str, seed: int, salt: str) -> Column:
    """A reproducible uniform draw in [0, 1) per key.

    The draw depends only on the key, the seed and the salt -- never on
    partitioning -- so reruns agree and different uses (sample, split, folds,
    baseline) are independent when they use different salts.
    """
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), _c(key).cast("string")))
    # First eight hex digits -> integer in [0, 2^32).
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return bits / F.lit(4294967296.0)
