"""Saving and reloading the selected hours-class classifier with its fitted transforms.

A saved classifier is a folder holding ``meta.json`` (model kind, class edges,
priors), the vocabulary with IDF weights as Parquet, and either the Naive Bayes
table as Parquet or a Spark ML tree model.  Loading returns a scorer that
applies the same stop words, vocabulary and model to new review rows.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import features as feat
from hourglass.operators import trees
from hourglass.operators.naive_bayes import NaiveBayesModel, predict_naive_bayes

# Layout version of a saved classifier folder; part of where classifiers are published.
FORMAT = "classifier-v3"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path).collect())


def save(path: str, name: str, model, setup) -> None:
    spark = setup.rows.sparkSession
    meta = {
        "model": name,
        "edges": list(setup.bins.edges),
        "kept": list(setup.bins.kept),
        "train_rows": setup.tables.vocab.train_rows,
    }
    setup.tables.vocab.idf.write.parquet(f"{path}/idf")
    if isinstance(model, NaiveBayesModel):
        meta["classes"] = model.classes
        meta["log_priors"] = {str(k): v for k, v in model.log_priors.items()}
        meta["num_features"] = model.num_features
        meta["score_classes"] = model.score_classes
        model.theta.write.parquet(f"{path}/theta")
    else:
        setup.top_terms.write.parquet(f"{path}/top_terms")
        model.write().save(f"{path}/model")
    _write_text(spark, f"{path}/meta", json.dumps(meta))


def hours_bins(spark: SparkSession, path: str) -> feat.HoursBins:
    """The class edges that a saved classifier was trained on."""
    meta = json.loads(_read_text(spark, f"{path}/meta"))
    return feat.HoursBins(tuple(meta["edges"]), tuple(meta["kept"]))


def predict(spark: SparkSession, path: str, rows: DataFrame, stop_words: list[str]) -> DataFrame:
    """Predicted class (``prediction``) of every row of ``rows`` (row_id, text, early_access)."""
    meta = json.loads(_read_text(spark, f"{path}/meta"))
    idf = spark.read.parquet(f"{path}/idf")
    tagged = rows.withColumn("split", F.lit("score")).withColumn("hours", F.lit(None).cast("double"))
    terms = feat.term_rows_of(tagged, stop_words, ["split", "hours"])
    weights = feat.tfidf(terms, idf, ["split", "hours"])
    if meta["model"] == "naive_bayes":
        model = NaiveBayesModel(
            [int(c) for c in meta["classes"]],
            {int(k): v for k, v in meta["log_priors"].items()},
            spark.read.parquet(f"{path}/theta"),
            meta["num_features"],
            meta["score_classes"],
        )
        long = feat.assemble_long(weights, tagged, ["split", "hours"])
        return predict_naive_bayes(model, long, []).select("row_id", "prediction")
    loaded = PipelineModel.load(f"{path}/model")
    top = spark.read.parquet(f"{path}/top_terms")
    size = top.count()
    data = trees.text_vectors(weights, tagged, top, size, [])
    return loaded.transform(data).select("row_id", F.col("prediction").cast("int").alias("prediction"))
