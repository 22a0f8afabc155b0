"""Recommender building blocks: key dictionaries and explicit-feedback ALS.

Users and products are mapped to dense ids by a dictionary *table* (most frequent
first, ties by code point), not by a driver-side label list, because the user
dictionary grows with the data.  Keys join to it by broadcast only when it is
proven small.  A NULL or unknown key takes the shared extra id ``size``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.factorization import best_of, factorize
from hourglass.operators.joins import join_lookup
from hourglass.operators.ordering import with_position


def build_dictionary(df: DataFrame, key: str, kind: str) -> DataFrame:
    """(kind, value, rows, index): distinct non-NULL keys numbered by descending count."""
    counted = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(F.count("*").alias("rows"))
    numbered = with_position(counted, [F.desc("rows"), F.asc("value")], "position")
    return numbered.select(
        F.lit(kind).alias("kind"), "value", "rows", F.col("position").cast("double").alias("index")
    )


def dictionary_size(dictionary: DataFrame) -> int:
    return dictionary.count()


def apply_dictionary(df: DataFrame, dictionary: DataFrame, key: str, out: str, size: int) -> DataFrame:
    """Add ``out``: the key's index, or ``size`` (the shared extra id) for NULL or unknown keys."""
    lookup = dictionary.select(F.col("value").alias("_key"), F.col("index").alias("_index"))
    joined = join_lookup(df, lookup, df[key] == lookup["_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_index"), F.lit(float(size)))).drop("_key", "_index")


# Ratings per block: blocks grow with the data instead of a fixed count.  A task reads its
# block in batches, and fewer blocks need fewer copies of the users' ratings.
RATINGS_PER_BLOCK = 2_000_000


def als_blocks(ratings: int, cores: int, max_blocks: int) -> int:
    """Block count: one per core at least (the solves are CPU-bound), more for large inputs."""
    return max(cores, min(max_blocks, -(-ratings // RATINGS_PER_BLOCK)))


# Products whose factors are broadcast as one array, 200 bytes each.  More leave the factorization to
# Spark ML's ALS, which sends the factors of all users between tasks in every iteration.
MAX_BROADCAST_PRODUCTS = 500_000
# Products whose factors a join broadcasts as rows, which take more room.
MAX_JOINED_PRODUCTS = 100_000


class FactorModel:
    """User and product factors as tables of (id, features)."""

    def __init__(self, user_factors: DataFrame, item_factors: DataFrame):
        self.userFactors, self.itemFactors = user_factors, item_factors

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose user and product have factors, with ``prediction``."""
        items = self.itemFactors.select(F.col("id").alias("product_id_index"), F.col("features").alias("_item"))
        users = self.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("_user"))
        scored = join_lookup(df, items, "product_id_index", max_rows=MAX_JOINED_PRODUCTS).join(users, "user_id")
        return scored.withColumn("prediction", dot("_user", "_item")).drop("_user", "_item")


def dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


@dataclass(frozen=True)
class Factorizer:
    """Explicit-feedback factorization with regularization weighted by the number of ratings."""

    rank: int
    reg: float
    max_iter: int
    seed: int
    rating: str
    blocks: int

    def _counts(self, ratings: DataFrame) -> dict[int, int] | None:
        """Ratings per product, or None for more products than are broadcast."""
        counts = ratings.groupBy("product_id_index").count()
        rows = counts.limit(MAX_BROADCAST_PRODUCTS + 1).collect()
        return dict(map(tuple, rows)) if len(rows) <= MAX_BROADCAST_PRODUCTS else None

    def fit(self, ratings: DataFrame) -> FactorModel:
        counts = self._counts(ratings)
        if counts is None:
            model = self._spark_als().fit(ratings)
            return FactorModel(model.userFactors, model.itemFactors)
        fitted = factorize(
            ratings, self.rating, counts, self.rank, self.reg, [self.max_iter], self.seed, self.blocks
        )
        return FactorModel(*fitted.factors(self.max_iter))

    def cross_validate(
        self, ratings: DataFrame, iters: list[int], fold: str, folds: int
    ) -> tuple[FactorModel, list[tuple[int, float]]]:
        """The model of the best number of iterations on all ratings, and each number's mean error over the folds."""
        counts = self._counts(ratings)
        if counts is None:
            return self._spark_cross_validate(ratings, iters, fold, folds)
        fitted = factorize(
            ratings, self.rating, counts, self.rank, self.reg, iters, self.seed, self.blocks, fold, folds
        )
        scores = [(n, sum(fitted.errors[n]) / folds) for n in iters]
        return FactorModel(*fitted.factors(best_iterations(scores))), scores

    def _spark_als(self) -> ALS:
        # It holds whole blocks in memory, so they are smaller.
        return ALS(
            numUserBlocks=4 * self.blocks,
            numItemBlocks=4 * self.blocks,
            rank=self.rank,
            maxIter=self.max_iter,
            regParam=self.reg,
            userCol="user_id",
            itemCol="product_id_index",
            ratingCol=self.rating,
            coldStartStrategy="drop",
            implicitPrefs=False,
            nonnegative=False,
            seed=self.seed,
        )

    def _spark_cross_validate(self, ratings: DataFrame, iters: list[int], fold: str, folds: int):
        est = self._spark_als()
        grid = ParamGridBuilder().addGrid(est.maxIter, iters).build()
        evaluator = RegressionEvaluator(metricName="rmse", labelCol=self.rating, predictionCol="prediction")
        cv = CrossValidator(
            estimator=est,
            estimatorParamMaps=grid,
            evaluator=evaluator,
            numFolds=folds,
            foldCol=fold,
            seed=self.seed,
            parallelism=len(iters),
        ).fit(ratings)
        scores = [(int(pm[est.maxIter]), float(m)) for pm, m in zip(grid, cv.avgMetrics)]
        return FactorModel(cv.bestModel.userFactors, cv.bestModel.itemFactors), scores


def best_iterations(scores: list[tuple[int, float]]) -> int:
    """The number of iterations with the lowest error, ties to the smaller."""
    return min(scores, key=lambda s: (s[1], s[0]))[0]


def als(
    rank: int = 50,
    reg: float = 0.1,
    max_iter: int = 10,
    seed: int = 42,
    rating: str = "log_hours",
    blocks: int = 10,
) -> Factorizer:
    return Factorizer(rank, reg, max_iter, seed, rating, blocks)


def als_input(triples: DataFrame) -> DataFrame:
    """Integer ALS columns from double indices."""
    return triples.withColumn("user_id", F.col("user_index").cast("int")).withColumn(
        "product_id_index", F.col("product_index").cast("int")
    )


def cross_validate(
    train: DataFrame, iters: list[int], folds_col: str = "fold", folds: int = 3, seed: int = 42, blocks: int = 10
) -> tuple[FactorModel, list[tuple[int, float]]]:
    """Three-fold search over the number of iterations; returns (model of the best, [(iter, rmse)])."""
    return als(seed=seed, blocks=blocks).cross_validate(train, iters, folds_col, folds)


def factor_table(model) -> DataFrame:
    """(kind, index, factors) for every user and product with factors."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("double").alias("index"), "features")
    items = model.itemFactors.select(
        F.lit("product").alias("kind"), F.col("id").cast("double").alias("index"), "features"
    )
    return users.unionByName(items).withColumnRenamed("features", "factors")


def with_factors(dictionary: DataFrame, factors: DataFrame, kind: str) -> DataFrame:
    """``dictionary`` with each key's ``features``, NULL without; factors of the shared extra id get a row without a value."""
    features = factors.select(F.col("id").cast("double").alias("index"), "features")
    return dictionary.drop("kind").join(features, "index", "full").select(
        F.lit(kind).alias("kind"), "value", "rows", "index", "features"
    )


def top_products(users: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """(username, rank, product_id, rating): each user's ``k`` products of highest rating, ties to the smaller index.

    Both tables hold ``value``, ``index`` and ``features``.  The products are broadcast, in
    slices where they are many, and the users stay where they are.
    """
    size = products.agg(F.max("index")).first()[0]
    found = None
    for low in range(0, int(size or 0) + 1, MAX_BROADCAST_PRODUCTS):
        some = products.filter((F.col("index") >= low) & (F.col("index") < low + MAX_BROADCAST_PRODUCTS)).orderBy("index")
        rows = some.select("value", F.col("features").cast("array<float>")).toArrow()
        names, features = (rows.column(i).combine_chunks() for i in range(2))
        factors = features.flatten().to_numpy().reshape(len(names), -1) if len(names) else np.empty((0, 0), np.float32)
        shared = users.sparkSession.sparkContext.broadcast((names, factors))
        part = users.select("value", "features").mapInArrow(
            best_of(shared, k), "username string, rank int, product_id string, rating double"
        )
        found = part if found is None else found.unionByName(part)
    if size is None or size < MAX_BROADCAST_PRODUCTS:
        return found
    best = Window.partitionBy("username").orderBy(F.desc("rating"), "product_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
