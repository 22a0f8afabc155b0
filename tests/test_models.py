"""Regression, estimate, classifiers and the recommender: exact laws and quality floors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hourglass.functions.values import hours_from_log, log_hours


def test_log_round_trip(spark):
    df = spark.createDataFrame([(0.0,), (1.5,), (42000.0,)], "hours double")
    back = df.select((F.pow(F.lit(2.0), log_hours("hours")) - 1).alias("h"), "hours").collect()
    assert all(abs(r["h"] - r["hours"]) < 1e-9 * max(1, r["hours"]) for r in back)
    guarded = spark.createDataFrame([(None,), (float("nan"),), (-3.0,)], "p double").select(hours_from_log("p")).collect()
    assert [r[0] for r in guarded] == [None, None, 0.0]


def test_nb_accuracy_law(spark, sf_small):
    from hourglass.plans.model_jobs import nb_dev_accuracy

    r = nb_dev_accuracy(spark, sf_small).first()
    assert abs(r["accuracy"] + r["under_share"] + r["over_share"] - 1) < 1e-12
    assert r["train_rows"] == (r["train_rows"] + r["dev_rows"]) * 8 // 10


def test_estimate_variants_all_run(spark, sf_small):
    from hourglass.plans.model_jobs import estimate_hours_variants

    rows = estimate_hours_variants(spark, sf_small).collect()
    assert {(r["trim"], r["log"]) for r in rows} == {(True, True), (True, False), (False, True), (False, False)}
    assert all(r["rmse_hours"] >= 0 for r in rows)


def test_recommender_quality_and_laws(spark, sf_small):
    from hourglass.operators import recommender as rec
    from hourglass.plans import recommend_jobs

    triples = rec.als_input(recommend_jobs.als_training_triples(spark, sf_small))
    model = rec.als(max_iter=10).fit(triples)
    pred = model.transform(triples)
    r = pred.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("log_hours")) ** 2)).alias("model"),
        F.stddev_pop("log_hours").alias("mean_only"),
    ).first()
    assert r["model"] < r["mean_only"]
    top = recommend_jobs.recommend_top_products(spark, sf_small).toPandas()
    for _, g in top.groupby("username"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert g.product_id.is_unique and (g.predicted_hours.diff().dropna() <= 1e-9).all()
    assert (top.predicted_hours >= 0).all()


def test_linear_regression_matches_numpy_end_to_end(spark, sf_small):
    from hourglass.plans.model_jobs import linear_regression_hours, naive_bayes_text
    from hourglass.plans.text_jobs import split_rows

    rows = split_rows(spark, sf_small).select("row_id", "text", "hours", "early_access", "split").toPandas()
    nb = naive_bayes_text(spark, sf_small).select("row_id", "nb_pred").toPandas()
    df = rows.merge(nb, on="row_id")
    train = df[df.split == "train"]
    kept = train[train.hours <= np.percentile(train.hours, 90)]
    length = kept.text.str.len().astype(float)
    sd = length.std(ddof=0) or 1.0
    z = (length - length.mean()) / sd
    X = np.column_stack([np.ones(len(kept)), z, kept.nb_pred.astype(float), kept.early_access.astype(float)])
    beta = np.linalg.lstsq(X, np.log2(kept.hours + 1), rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in linear_regression_hours(spark, sf_small).collect()}
    want = dict(zip(["intercept", "z_length", "nb_pred", "early_access"], beta))
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6, k


def test_boosted_trees_handle_more_than_two_classes(spark):
    """Above two classes, boosting runs one model per class against the rest."""
    from pyspark.ml.functions import array_to_vector

    from hourglass.operators import trees

    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        c = i % 3
        # Rows made up for the test: the class shows in the length of the text.
        rows.append((i, c, "w " * (5 + 20 * c + int(rng.integers(0, 5))), bool(c == 2), [float(c == 1), 0.0]))
    df = spark.createDataFrame(rows, "row_id long, label int, text string, early_access boolean, v array<double>")
    df = df.withColumn("text_vec", array_to_vector("v")).withColumn("length", F.length("text"))
    model = trees.feature_pipeline(trees.boosted_trees("label", 3), 2).fit(df)
    acc = model.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
