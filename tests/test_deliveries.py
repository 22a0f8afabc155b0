"""New deliveries: saved models on raw reviews, and merging into the review table."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from hourglass.plans.review_store import ReviewStore

# Made-up reviews; row 4 of the first source and all without a key stay whatever comes later.
SCHEMA = "row_id bigint, username string, product_id string, text string, hours double"
STORED = [(1, "a", "1", "old", 1.0), (2, "a", "1", "newer", 2.0), (3, "b", "1", "only", None), (4, "A", "1", "case", 3.0), (5, None, "1", "x", 1.0)]
NEW = [(1, "a", "1", None, None), (2, None, "1", "x", 1.0), (3, None, "1", "x", 1.0), (9, "c", "2", "first", 1.0), (7, "c", "2", "earlier", 5.0)]


def rows_of(store) -> list[tuple]:
    return sorted((r["source"], r["row_id"]) for r in store.read().collect())


def test_a_delivery_is_merged_once_and_whole(spark, tmp_path, monkeypatch):
    store, new = ReviewStore(spark, str(tmp_path / "store")), spark.createDataFrame(NEW, SCHEMA)
    store.create(spark.createDataFrame(STORED, SCHEMA), "stored")
    before = rows_of(store)
    assert before == [("stored", 2), ("stored", 3), ("stored", 4), ("stored", 5)]
    with monkeypatch.context() as patch:  # a run that stops before it publishes
        patch.setattr("hourglass.plans.review_store.publish", lambda *_: (_ for _ in ()).throw(RuntimeError))
        with pytest.raises(RuntimeError):
            store.merge(new, "new")
    assert rows_of(store) == before
    for _ in range(2):
        store.merge(new, "new")
        assert rows_of(store) == [("new", 1), ("new", 2), ("new", 3), ("new", 9), ("stored", 3), ("stored", 4), ("stored", 5)]
    store.merge(spark.createDataFrame([(1, "b", "1", "again", 1.0)], SCHEMA), "newest")
    store.merge(new, "new")  # a late repeat doesn't bring old reviews back
    assert ("stored", 3) not in rows_of(store) and store.sources() == ["stored", "new", "newest"]
