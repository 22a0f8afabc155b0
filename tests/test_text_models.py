"""Text features and Naive Bayes against a plain-Python computation of the same formulas."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from hourglass.plans import model_jobs, text_jobs
from hourglass.schema import WHITESPACE

TOKEN = re.compile(r"[a-z0-9_]{2,}")


def _clean(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in ["username", "product_id", "text", "date", "compensation"]:
        df[c] = df[c].map(lambda v: None if v is None else (v.strip(WHITESPACE) or None))
    for c in ["hours", "products", "found_funny"]:
        df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    keep = df["hours"].notna() & df["early_access"].notna() & df["text"].notna()
    return df[keep].sort_values("row_id").reset_index(drop=True)


def _tokens(text: str, stop: set[str]) -> list[str]:
    folded = unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore").decode("ascii")
    return [t for t in TOKEN.findall(folded) if t not in stop]


def _percentile(values: list[float], q: float) -> float:
    xs = sorted(values)
    h = (len(xs) - 1) * q
    f = math.floor(h)
    hi = xs[min(f + 1, len(xs) - 1)]
    return xs[f] + (h - f) * (hi - xs[f])


def brute_force_nb(data_dir: str):
    reviews = pd.read_parquet(os.path.join(data_dir, "reviews.parquet"))
    stop = set(pd.read_parquet(os.path.join(data_dir, "stop_words.parquet"))["word"])
    rows = _clean(reviews.astype(object).where(reviews.notna(), None))
    n = len(rows)
    k = (n * 8) // 10
    rows["split"] = ["train"] * k + ["dev"] * (n - k)
    train = rows[rows.split == "train"]
    median = _percentile([float(h) for h in train.hours], 0.5)
    lo, hi = float(train.hours.min()), float(train.hours.max())
    inner = [median] if (median - lo > 1e-8 and hi - median > 1e-8) else []
    rows["hours_class"] = [sum(1 for e in inner if h >= e) for h in rows.hours]
    rows["tokens"] = [_tokens(t, stop) for t in rows.text]
    df = Counter()
    for toks in rows[rows.split == "train"].tokens:
        df.update(set(toks))
    n_train = int((rows.split == "train").sum())
    idf = {t: math.log((1 + n_train) / (1 + d)) + 1 for t, d in df.items()}
    weights = []
    for toks in rows.tokens:
        counts = Counter(t for t in toks if t in idf)
        raw = {t: c * idf[t] for t, c in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        weights.append({t: v / norm for t, v in raw.items()} if norm else {})
    rows["weights"] = weights
    tr = rows[rows.split == "train"]
    classes = sorted(set(tr.hours_class))
    s = {c: Counter() for c in classes}
    for c, w in zip(tr.hours_class, tr.weights):
        s[c].update(w)
    v = len(idf)
    theta = {c: {t: math.log((s[c][t] + 1) / (sum(s[c].values()) + v)) for t in idf} for c in classes}
    prior = {c: math.log(int((tr.hours_class == c).sum()) / len(tr)) for c in classes}
    preds = {}
    for rid, w in zip(rows.row_id, rows.weights):
        scores = {c: prior[c] + sum(x * theta[c][t] for t, x in w.items()) for c in classes}
        best = max(scores.values())
        preds[int(rid)] = (scores, min(c for c in classes if scores[c] == best))
    return rows, idf, preds


@pytest.fixture(scope="module")
def brute_force(data_root):
    return brute_force_nb(os.path.join(data_root, "sf0.001"))


def test_idf_matches(spark, sf_small, brute_force):
    _, idf, _ = brute_force
    got = {r["term"]: r["idf"] for r in text_jobs.idf_weights(spark, sf_small).collect()}
    assert set(got) == set(idf)
    assert all(abs(got[t] - idf[t]) < 1e-9 for t in idf)


def test_tfidf_rows_have_unit_norm(spark, sf_small):
    df = text_jobs.tfidf_vectors(spark, sf_small).toPandas()
    norms = df.assign(sq=df.weight**2).groupby("row_id").sq.sum()
    assert ((norms - 1.0).abs() < 1e-9).all()


def test_naive_bayes_scores_match(spark, sf_small, brute_force):
    rows, _, preds = brute_force
    got = {r["row_id"]: r for r in model_jobs.naive_bayes_text(spark, sf_small).collect()}
    assert set(got) == set(preds)
    for rid, (scores, pred) in preds.items():
        r = got[rid]
        assert r["nb_pred"] == pred
        for c, v in scores.items():
            assert abs(r[f"score_{c}"] - v) < 1e-6


def test_tokens_fold_and_split(spark, sf_small):
    from hourglass.functions.text import fold_to_ascii, tokenize

    # Text made up for the test: ligature, full-width letters, sharp s, Cyrillic, emoji.
    df = spark.createDataFrame([("ﬁnally ＦＵＮ Straße Игра 🎮 don't co-op 10/10",)], "text string")
    row = df.select(fold_to_ascii("text").alias("n"), tokenize(fold_to_ascii("text")).alias("t")).first()
    assert row["n"] == "finally fun strae   don't co-op 10/10"
    assert row["t"] == ["finally", "fun", "strae", "don", "co", "op", "10", "10"]


def _golden_dir(spark, tmp_path_factory):
    """The eight-row table of hand-worked examples, plus a one-word stop list.

    The reviews are made up for the test.
    """
    base = tmp_path_factory.mktemp("golden")
    rows = [
        (0, "ann", "p1", "  Great game, great fun ", 1.0, False, "2013-05-01"),
        (1, "bob", "p1", "Café bug bug", 3.0, True, "2014-12-31"),
        (2, "ann", "p2", "fun", 7.0, False, "2015-01-01"),
        (3, "cy", "p2", "   ", 2.0, False, "2015-06-01"),
        (4, "dee", "p3", "slow bug", None, False, "2016-02-02"),
        (5, "bob", "p2", "the a I", 15.0, True, "2016-03-03"),
        (6, "bob", "p2", "the a I", 15.0, True, "2016-03-03"),
        (7, " ann", "p3", "great fun", 0.0, False, "2017-07-07"),
    ]
    full = [r + (1.0, 0, 1, None, None) for r in rows]
    schema = (
        "row_id bigint, username string, product_id string, text string, hours double, early_access boolean, "
        "date string, products double, page_order bigint, page bigint, found_funny double, compensation string"
    )
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(str(base / "reviews.parquet"))
    spark.createDataFrame([("the",)], "word string").coalesce(1).write.parquet(str(base / "stop_words.parquet"))
    return str(base)


def test_golden_table(spark, tmp_path_factory):
    d = _golden_dir(spark, tmp_path_factory)
    split = {r["row_id"]: r["split"] for r in text_jobs.split_rows(spark, d).collect()}
    assert [k for k, v in sorted(split.items()) if v == "train"] == [0, 1, 2, 5]
    idf = {r["term"]: r["idf"] for r in text_jobs.idf_weights(spark, d).collect()}
    assert sorted(idf) == ["bug", "cafe", "fun", "game", "great"]
    assert abs(idf["fun"] - 1.510826) < 1e-6 and abs(idf["bug"] - 1.916291) < 1e-6
    w = {(r["row_id"], r["term"]): r["weight"] for r in text_jobs.tfidf_vectors(spark, d).collect()}
    assert abs(w[(0, "great")] - 0.843530) < 1e-6 and abs(w[(7, "fun")] - 0.619130) < 1e-6
    nb = {r["row_id"]: r for r in model_jobs.naive_bayes_text(spark, d).collect()}
    assert abs(nb[7]["score_0"] + 2.944801) < 1e-6 and abs(nb[7]["score_1"] + 2.780379) < 1e-6
    assert [nb[i]["nb_pred"] for i in (0, 1, 2, 5, 6, 7)] == [0, 0, 1, 0, 0, 1]
    bins = {r["row_id"]: r["hours_class"] for r in text_jobs.quantile_bins(spark, d).collect()}
    assert [bins[i] for i in (0, 1, 2, 5, 6, 7)] == [0, 0, 1, 1, 1, 0]


def test_dev_rows_never_affect_the_fit(spark, sf_small, tmp_path_factory):
    """Scrambling dev hours and text changes no fitted edge, IDF weight or train score."""
    from pyspark.sql import functions as F

    base = tmp_path_factory.mktemp("devswap")
    reviews = spark.read.parquet(os.path.join(sf_small, "reviews.parquet"))
    split = text_jobs.split_rows(spark, sf_small).select("row_id", "split")
    dev_ids = split.filter(F.col("split") == "dev").select("row_id").withColumn("_dev", F.lit(True))
    # Dev text made up for the test replaces the real dev reviews.
    swapped = (
        reviews.join(dev_ids, "row_id", "left")
        .withColumn("hours", F.when(F.col("_dev"), F.lit(99999.0)).otherwise(F.col("hours")))
        .withColumn("text", F.when(F.col("_dev"), F.lit("zzz unseen words only")).otherwise(F.col("text")))
        .drop("_dev")
    )
    swapped.write.parquet(str(base / "reviews.parquet"))
    spark.read.parquet(os.path.join(sf_small, "stop_words.parquet")).write.parquet(str(base / "stop_words.parquet"))
    d2 = str(base)

    def train_scores(d):
        nb = model_jobs.naive_bayes_text(spark, d).filter(F.col("split") == "train")
        return {r["row_id"]: (r["score_0"], r["score_1"], r["nb_pred"]) for r in nb.collect()}

    assert sorted(r[0] for r in text_jobs.idf_weights(spark, sf_small).collect()) == sorted(
        r[0] for r in text_jobs.idf_weights(spark, d2).collect()
    )
    a, b = train_scores(sf_small), train_scores(d2)
    assert a.keys() == b.keys()
    for k in a:
        assert all(abs(x - y) < 1e-9 for x, y in zip(a[k][:2], b[k][:2])) and a[k][2] == b[k][2]
