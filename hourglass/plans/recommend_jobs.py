"""Recommender jobs: dictionaries, ALS training with cross-validation, scoring, top-k.

``train_recommender`` saves the user and product dictionaries with the factors of each key
under the shared checkpoint folder; ``score_new_data`` and
``recommend_top_products`` load them (training first if they are absent).
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import work_dir
from hourglass.storage import base_dir, latest, new_attempt, publish
from hourglass.functions.values import hours_from_log, log_hours
from hourglass.operators import recommender as rec
from hourglass.operators.joins import join_lookup
from hourglass.operators.metrics import regression_metrics
from hourglass.operators.splits import assign_folds, random_split
from hourglass.plans.review_jobs import cleaned_reviews, split_reviews, trim_by_percentile
from hourglass.sources.jsonl import read_jsonl, write_jsonl
from hourglass.sources.tables import read_score_requests, table_path

TUNED_ITERATIONS = [5, 10, 15]
# Layout version of a saved recommender folder; part of where recommenders are published.
FORMAT = "recommender-v2"


def index_users_products(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_reviews(spark, data_dir)
    return rec.build_dictionary(clean, "username", "user").unionByName(
        rec.build_dictionary(clean, "product_id", "product")
    )


def _indexed(df: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    n_users, n_products = users.count(), products.count()
    out = rec.apply_dictionary(df, users, "username", "user_index", n_users)
    return rec.apply_dictionary(out, products, "product_id", "product_index", n_products)


def _approx_cut(df: DataFrame, q: float = 0.9, accuracy: int = 1000) -> float:
    return df.agg(F.percentile_approx("hours", q, accuracy)).first()[0]


# Columns the recommender reads; only these are cached.
RATING_COLUMNS = ["row_id", "username", "product_id", "hours"]


def als_training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_reviews(spark, data_dir).select(*RATING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    users = rec.build_dictionary(clean, "username", "user").persist()
    products = rec.build_dictionary(clean, "product_id", "product").persist()
    cut = _approx_cut(clean)
    kept = clean.filter(F.col("hours") <= F.lit(cut))
    return _indexed(kept, users, products).select(
        "row_id", "user_index", "product_index", log_hours("hours").alias("log_hours")
    )


def _blocks(spark: SparkSession, ratings: int) -> int:
    return rec.als_blocks(
        ratings, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def als_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    triples = rec.als_input(als_training_triples(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    model = rec.als(max_iter=10, blocks=_blocks(spark, triples.count())).fit(triples)
    return rec.factor_table(model)


class RecommenderInputs:
    """Cleaned rows split 80/20 at random, dictionaries fitted on train, trimmed train triples."""

    def __init__(self, spark: SparkSession, data_dir: str):
        clean = cleaned_reviews(spark, data_dir).select(*RATING_COLUMNS)
        self.rows = random_split(clean, (0.8, 0.2), 42).persist(StorageLevel.MEMORY_AND_DISK)
        train = self.rows.filter(F.col("split") == "train")
        self.users = rec.build_dictionary(train, "username", "user").persist()
        self.products = rec.build_dictionary(train, "product_id", "product").persist()
        self.cut = _approx_cut(train)
        trimmed = train.filter(F.col("hours") <= F.lit(self.cut))
        self.train = assign_folds(
            rec.als_input(_indexed(trimmed, self.users, self.products).withColumn("log_hours", log_hours("hours"))),
            3,
            42,
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.dev = rec.als_input(_indexed(self.rows.filter(F.col("split") == "dev"), self.users, self.products))


def _tuning(inputs: RecommenderInputs):
    """Cross-validated RMSE per iteration count, the best count, and the model refitted with it."""
    blocks = _blocks(inputs.train.sparkSession, inputs.train.count())
    model, scores = rec.cross_validate(inputs.train, TUNED_ITERATIONS, blocks=blocks)
    return scores, rec.best_iterations(scores), model


def als_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, best, _ = _tuning(RecommenderInputs(spark, data_dir))
    return spark.createDataFrame(
        [(it, rmse, it == best) for it, rmse in scores], "max_iter int, rmse_log double, best boolean"
    )


def model_base(spark: SparkSession, data_dir: str) -> str:
    """Where recommenders trained on ``data_dir`` are published."""
    return base_dir(spark, "recommender", table_path(data_dir, "reviews"), FORMAT)


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ALS by cross-validation, refit, score held-out reviews, save dictionaries and model."""
    inputs = RecommenderInputs(spark, data_dir)
    # The cross-validator refits the best setting on all trimmed train rows.
    _, best, model = _tuning(inputs)
    scored = model.transform(inputs.dev).withColumn("pred_hours", hours_from_log("prediction"))
    m = regression_metrics(scored, "pred_hours", "hours").first()
    counts = inputs.rows.agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "dev").alias("dev")
    ).first()
    trimmed = inputs.train.count()
    base = model_base(spark, data_dir)
    out = new_attempt(base)
    rec.with_factors(inputs.users, model.userFactors, "user").write.parquet(f"{out}/users")
    rec.with_factors(inputs.products, model.itemFactors, "product").write.parquet(f"{out}/products")
    meta = {"best_max_iter": best, "cut": inputs.cut}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{out}/meta")
    publish(spark, base, out)
    dev_rows = counts["dev"]
    row = (
        counts["train"],
        dev_rows,
        trimmed,
        best,
        m["rows"],
        (m["rows"] / dev_rows) if dev_rows else None,
        m["rmse"],
        m["under_share"],
        m["over_share"],
    )
    return spark.createDataFrame(
        [row],
        "train_rows bigint, dev_rows bigint, trimmed_train_rows bigint, best_max_iter int, scored_dev_rows bigint, "
        "coverage double, rmse_hours double, under_share double, over_share double",
    )


class SavedRecommender:
    """The saved dictionaries, each key with its factors; the shared extra ids are the rows without a value."""

    def __init__(self, spark: SparkSession, path: str):
        self.users = spark.read.parquet(f"{path}/users")
        self.products = spark.read.parquet(f"{path}/products")
        self.extra = {
            key: table.filter("value is null").select("features").first()
            for key, table in (("username", self.users), ("product_id", self.products))
        }

    def _with_factors(self, df: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Adds ``_<key>``: the factors of the key, or those of the shared extra id for NULL and unknown keys."""
        known = table.filter("value is not null").select(F.col("value").alias("_value"), F.col("features").alias("_found"))
        extra = F.lit(self.extra[key]["features"] if self.extra[key] else None).cast("array<float>")
        joined = join_lookup(df, known, F.col(key) == F.col("_value"), "left", rec.MAX_JOINED_PRODUCTS)
        return joined.withColumn(f"_{key}", F.when(F.col("_value").isNull(), extra).otherwise(F.col("_found"))).drop("_value", "_found")

    def score(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose user and product ids have factors, with ``prediction`` in hours."""
        found = self._with_factors(self._with_factors(df, self.products, "product_id"), self.users, "username")
        scored = found.withColumn("prediction", hours_from_log(rec.dot("_username", "_product_id")))
        return scored.filter(F.col("prediction").isNotNull()).drop("_username", "_product_id")


def load_recommender(spark: SparkSession, data_dir: str) -> SavedRecommender:
    """The newest published recommender for ``data_dir``, training one first if there is none."""
    base = model_base(spark, data_dir)
    path = latest(spark, base)
    if path is None:
        train_recommender(spark, data_dir)
        path = latest(spark, base)
    return SavedRecommender(spark, path)


def score_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request once with the saved model; overwrite the predictions folder."""
    saved = load_recommender(spark, data_dir)
    requests = read_score_requests(spark, data_dir).dropDuplicates(["request_id"])
    scored = saved.score(requests).select("request_id", "username", "product_id", "prediction")
    # The predictions folder belongs to this job; each run replaces it.
    out = work_dir(spark, "predictions", table_path(data_dir, "score_requests"))
    write_jsonl(scored, out, mode="overwrite")
    return read_jsonl(spark, out, "request_id bigint, username string, product_id string, prediction double")


def recommend_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten products of highest predicted hours for every known user with factors."""
    saved = load_recommender(spark, data_dir)
    users, products = (t.filter("value is not null and features is not null") for t in (saved.users, saved.products))
    return rec.top_products(users, products, k).select(
        "username", "rank", "product_id", hours_from_log("rating").alias("predicted_hours")
    )


def _mark_known_keys(dev: DataFrame, train: DataFrame, kept: DataFrame) -> DataFrame:
    """``dev`` with ``known_username`` and ``known_product_id``: whether a model fitted on ``kept`` has their factors.

    A key seen on a kept train row has factors; a NULL key or one never seen in train
    takes the shared extra id; a key whose train rows were all trimmed has an id
    without factors.
    """
    for key in ("username", "product_id"):
        extra = kept.filter(F.col(key).isNull()).limit(1).count() > 0
        # A key's smallest flag tells whether it is on a kept row (0) or on trimmed rows only (1).
        seen = kept.select(key, F.lit(0).alias("_trimmed")).union(train.select(key, F.lit(1)))
        seen = seen.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min("_trimmed").alias("_trimmed"))
        dev = join_lookup(dev, seen, F.col(key) == F.col("_key"), "left")
        dev = dev.withColumn(f"known_{key}", F.coalesce(F.col("_trimmed") == 0, F.lit(extra))).drop("_key", "_trimmed")
    return dev


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of dev rows whose user and product both appear on a kept (trimmed) train row."""
    rows = split_reviews(spark, data_dir).select("username", "product_id", "hours", "split")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    kept, _ = trim_by_percentile(train, 0.9)
    marked = _mark_known_keys(rows.filter(F.col("split") == "dev"), train, kept)
    ku, kp = F.col("known_username"), F.col("known_product_id")
    n = F.count("*")
    return marked.agg(
        n.alias("dev_rows"),
        F.count_if(ku).alias("known_user_rows"),
        F.count_if(kp).alias("known_product_rows"),
        F.count_if(ku & kp).alias("scorable_rows"),
        F.try_divide(F.count_if(ku & kp), n).alias("coverage"),
    )


def _with_key_mean(df: DataFrame, train: DataFrame, key: str, out: str) -> DataFrame:
    """``df`` with the mean log hours of the train rows that share its key; NULL and unseen keys take that of NULL keys."""
    means = train.groupBy(F.col(key).alias("_key")).agg(F.avg("log_hours").alias(out))
    without_key = means.filter("_key is null").first()
    joined = join_lookup(df, means.filter("_key is not null"), F.col(key) == F.col("_key"), "left").drop("_key")
    return joined.withColumn(out, F.coalesce(out, F.lit(without_key[out] if without_key else None).cast("double")))


def recommender_vs_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev errors of the factor model beside those of plain means, to tell whether it earns its cost.

    All methods learn from the trimmed train rows of the ordered split and predict log
    hours for the same dev rows: those whose user and product have factors.  One row
    gives each method's RMSE in hours and in log hours, all NULL without such dev rows.
    """
    rows = split_reviews(spark, data_dir).select("username", "product_id", "hours", "split")
    rows = rows.withColumn("log_hours", log_hours("hours")).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    kept, _ = trim_by_percentile(train, 0.9)
    dev = _mark_known_keys(rows.filter(F.col("split") == "dev"), train, kept).filter("known_username and known_product_id")

    methods = ["overall_mean", "user_mean", "product_mean", "factors"]
    if dev.isEmpty():
        scored = dev.select("hours", "log_hours", *(F.lit(None).cast("double").alias(m) for m in methods))
    else:
        overall = kept.agg(F.avg("log_hours"), F.count("*")).first()
        users = rec.build_dictionary(train, "username", "user").persist()
        products = rec.build_dictionary(train, "product_id", "product").persist()
        model = rec.als(blocks=_blocks(spark, overall[1])).fit(rec.als_input(_indexed(kept, users, products)))
        scored = dev.withColumn("overall_mean", F.lit(overall[0]))
        scored = _with_key_mean(scored, kept, "username", "user_mean")
        scored = _with_key_mean(scored, kept, "product_id", "product_mean")
        scored = model.transform(rec.als_input(_indexed(scored, users, products)))
        scored = scored.withColumn("factors", F.col("prediction").cast("double"))

    def rmse(predicted, actual: str):
        return F.sqrt(F.avg((predicted - F.col(actual)) * (predicted - F.col(actual))))

    return scored.agg(
        F.count("*").alias("dev_rows"),
        *(rmse(hours_from_log(m), "hours").alias(f"{m}_rmse") for m in methods),
        *(rmse(F.col(m), "log_hours").alias(f"{m}_rmse_log") for m in methods),
    )


def also_reviewed_products(spark: SparkSession, data_dir: str, product_id: str | None = None) -> DataFrame:
    """What else the reviewers of one product review, and how much more often than reviewers at large.

    ``product_id`` is by default the product with the most reviewers (ties: the smallest
    id).  Each reviewer counts once per product.  Reviewers are marked as the product's
    own by one join, so no pairs of products are ever listed.
    """
    pairs = cleaned_reviews(spark, data_dir).select("username", "product_id").dropna().distinct()
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    if product_id is None:
        most = pairs.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").first()
        product_id = most["product_id"] if most else None
    chosen = F.col("product_id") == F.lit(product_id)
    own = pairs.filter(chosen).select("username", F.lit(True).alias("_own"))
    n_own, n_all = own.count(), pairs.select("username").distinct().count()
    counts = join_lookup(pairs.filter(~chosen), own, "username", "left").groupBy("product_id").agg(
        F.count("*").alias("reviewers"), F.count("_own").alias("shared")
    )
    lift = (F.col("shared") / F.lit(n_own)) / (F.col("reviewers") / F.lit(n_all))
    return counts.filter("shared > 0").withColumn("lift", lift)


def product_cold_start_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: dev reviews, those whose user never wrote a train review, and their share.

    Train and dev are the ordered split of the cleaned reviews; users compare
    exactly and a NULL user is never seen.  Products without dev reviews get no row.
    """
    rows = split_reviews(spark, data_dir).select("username", "product_id", "split").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    seen = (
        rows.filter((F.col("split") == "train") & F.col("username").isNotNull())
        .select(F.col("username").alias("_u"))
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    dev = rows.filter((F.col("split") == "dev") & F.col("product_id").isNotNull())
    marked = join_lookup(dev, seen, F.col("username") == F.col("_u"), "left")
    unseen = F.col("_seen").isNull()
    return marked.groupBy("product_id").agg(
        F.count("*").alias("dev_reviews"),
        F.count_if(unseen).alias("unseen_user_reviews"),
        F.try_divide(F.count_if(unseen), F.count("*")).alias("unseen_share"),
    )
