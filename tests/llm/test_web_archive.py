"""Web archives read back, record by record."""
from __future__ import annotations

import base64
import hashlib
import os

from hourglass.llm.web_archive import read_archives, write_archives


def digest(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def test_archives_hold_every_page(spark, sf_mid, tmp_path):
    pages = spark.read.parquet(os.path.join(sf_mid, "pages.parquet")).select("page_id", "url", "html")
    extra = [(-1, None, None), (-2, "http://x.example/ü\r\nA: b", ""), (-3, "", "\r\n\r\nWARC/1.1\r\n"), (-4, "u", "x" * 3_000_000), (-5, "v", "x" * 3_000_000)]
    pages = pages.union(spark.createDataFrame(extra, pages.schema))
    write_archives(pages, str(tmp_path / "archives"))
    rows = {int(r["id"]): r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    source = {r["page_id"]: r["html"] or "" for r in pages.collect()}
    first: dict[str, int] = {}
    for page in sorted(source):
        first.setdefault(source[page], page)
    assert rows.keys() == source.keys()
    for page, payload in source.items():
        row, response = rows[page], first[payload]
        assert row["payload_digest"] == digest(payload) and row["payload_bytes"] == len(payload.encode())
        if response == page:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"]).decode()) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", str(response), None)


def test_no_pages_and_pages_without_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "u", "a")], "page_id bigint, url string, html string")
    write_archives(pages, str(tmp_path / "some"))
    assert [(r["id"], r["record_type"]) for r in read_archives(spark, str(tmp_path / "some")).collect()] == [(None, "response")] * 2
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
