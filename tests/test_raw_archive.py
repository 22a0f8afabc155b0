"""One large gzip file of raw reviews against plain Python over the same lines."""

from __future__ import annotations

import gzip

import pytest

from hourglass.plans.io_jobs import ingest_raw_archive

# Lines made up for the test: good, bad, empty, with a carriage return, another separator and broken UTF-8.
LINES = [
    b"{'username': 'a', 'hours': 1.5, 'text': u'caf\\xe9'}", b"", b"{'hours': oops()}", b"{'username': 'b', 'page': 3}\r",
    "{'text': 'one line'}".encode(), b"{'text': '\xff'}", b"{'early_access': true}",
]


def test_refuses_what_has_no_single_order(spark, tmp_path):
    (tmp_path / "reviews.txt").write_text("{}\n")
    with pytest.raises(ValueError):
        ingest_raw_archive(spark, str(tmp_path / "reviews.txt"))
