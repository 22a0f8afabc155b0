"""Tree ensembles (random forest, gradient boosting) on sparse text features.

Trees keep statistics per feature, and Spark bins every feature of every training row,
so the text part is capped to the ``limit`` terms of highest document frequency (ties by
term).  Each row's vector is built from its own long-form weights, which are already
partitioned by ``row_id``, and holds only the terms that the row has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSizeHint
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.executor import ship_by_value
from hourglass.functions.text import text_length

ship_by_value(__name__)

#: Text features by default; a training row takes four bytes for each.
DEFAULT_TEXT_FEATURES = 1000


def _to_vectors(size: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, indices, values = batch.columns
            kind, sizes = pa.array(np.zeros(len(batch), np.int8)), pa.array(np.full(len(batch), size, np.int32))
            vectors = pa.StructArray.from_arrays([kind, sizes, indices, values], ["type", "size", "indices", "values"])
            yield pa.record_batch([*kept, vectors], [*batch.schema.names[:-2], "text_vec"])

    return convert


def text_vectors(weights: DataFrame, rows: DataFrame, top: DataFrame, size: int, keep: list[str]) -> DataFrame:
    """``row_id``, the ``keep`` columns, ``length``, ``early_access`` and ``text_vec``: sparse TF-IDF weights of the ``size`` top terms."""
    cols = ["row_id"] + [c for c in keep if c not in ("row_id", "text", "early_access")]
    entries = (
        weights.filter(F.col("term").isNotNull())
        .join(F.broadcast(top), "term")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("_entries"))
    )
    base = rows.select(*cols, text_length("text").alias("length"), "early_access")
    sparse = base.join(entries, "row_id", "left").select(
        *base.columns,
        F.coalesce(F.col("_entries.index"), F.array().cast("array<int>")).alias("_indices"),
        F.coalesce(F.col("_entries.weight"), F.array().cast("array<double>")).alias("_values"),
    )
    schema = T.StructType([*base.schema.fields, T.StructField("text_vec", VectorUDT())])
    return sparse.mapInArrow(_to_vectors(size), schema)


# The user-function stage: text length and the early-access flag as numbers.
LENGTH_AND_FLAG = (
    "SELECT *, CAST(length AS DOUBLE) AS length_feature, "
    "CASE WHEN early_access THEN 1.0 ELSE 0.0 END AS early_access_feature FROM __THIS__"
)


def feature_pipeline(estimator, text_size: int) -> Pipeline:
    """Length/flag function stage, vector assembly and ``estimator`` behind one fit/transform.

    The size hint tells the assembler the text vector's length, so it need not
    run the input plan to look at a first row.
    """
    return Pipeline(
        stages=[
            SQLTransformer(statement=LENGTH_AND_FLAG),
            VectorSizeHint(inputCol="text_vec", size=text_size, handleInvalid="error"),
            VectorAssembler(
                inputCols=["text_vec", "length_feature", "early_access_feature"], outputCol="features"
            ),
            estimator,
        ]
    )


def random_forest(label: str, seed: int = 42, trees: int = 5, depth: int = 12) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        maxDepth=depth,
        seed=seed,
        bootstrap=True,
    )


def boosted_trees(label: str, classes: int, seed: int = 42, rounds: int = 10, rate: float = 0.5, depth: int = 3):
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=rounds, stepSize=rate, maxDepth=depth, seed=seed)
    if classes <= 2:
        return gbt
    return OneVsRest(classifier=gbt, labelCol=label, featuresCol="features")
