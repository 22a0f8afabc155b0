"""Model jobs: Naive Bayes, the stacked hours estimate, era transfer and classifier comparison.

Rows are the cleaned reviews; train and dev are the ordered 80/20 split unless a
job says otherwise.  Fitted pieces (class edges, vocabulary, IDF, Naive Bayes
tables, scalers, regression coefficients) come from training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.storage import base_dir, new_attempt, publish
from hourglass.functions.text import text_length
from hourglass.functions.values import hours_from_log, log_hours, seeded_unit
from hourglass.operators import features as feat
from hourglass.operators import metrics, trees
from hourglass.operators.cleaning import normalize_missing
from hourglass.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes, predict_naive_bayes
from hourglass.operators.ordering import exact_percentiles
from hourglass.operators.regression import fit_least_squares
from hourglass.operators.splits import with_year
from hourglass.plans import classifier_store
from hourglass.plans.review_jobs import cleaned_reviews
from hourglass.plans.text_jobs import TextTables, build_text_tables, count_terms, split_rows, stop_word_list
from hourglass.sources.tables import read_reviews, table_path

KEEP = ["split", "hours"]


# --- Naive Bayes building blocks -------------------------------------------------


def text_nb(tables: TextTables, bins: feat.HoursBins, fit_split: str = "train") -> tuple[NaiveBayesModel, DataFrame]:
    """Fit text Naive Bayes on rows of ``fit_split``; score every row of ``tables``.

    Returns the model and (row_id, split, hours, hours_class, score_0.., nb_pred).
    """
    labelled = tables.weights.withColumn("hours_class", bins.label("hours"))
    fit = labelled.filter(F.col("split") == fit_split)
    fit_rows = fit.select("row_id", "hours_class").distinct()
    model = fit_naive_bayes(
        fit.select("row_id", "hours_class", F.col("term").alias("feature"), F.col("weight").alias("value")),
        fit_rows,
        "hours_class",
        bins.requested,
    )
    scored = predict_naive_bayes(
        model,
        labelled.select("row_id", "split", "hours", "hours_class", F.col("term").alias("feature"), F.col("weight").alias("value")),
        ["split", "hours", "hours_class"],
        pred_col="nb_pred",
    )
    return model, scored


def mixed_nb(
    tables: TextTables, rows: DataFrame, bins: feat.HoursBins, fit_split: str
) -> tuple[NaiveBayesModel, DataFrame]:
    """Naive Bayes on TF-IDF plus raw length and the early-access flag as count features."""
    long = feat.assemble_long(tables.weights, rows, ["split", "hours"]).withColumn(
        "hours_class", bins.label("hours")
    )
    fit = long.filter(F.col("split") == fit_split)
    fit_rows = rows.filter(F.col("split") == fit_split).select("row_id", bins.label("hours").alias("hours_class"))
    model = fit_naive_bayes(fit, fit_rows, "hours_class", bins.requested)
    scored = predict_naive_bayes(model, long, ["split", "hours", "hours_class"])
    return model, scored


# Columns the text models read; only these are cached.
MODEL_COLUMNS = ["row_id", "text", "hours", "early_access", "split"]


def _split_setup(spark: SparkSession, data_dir: str, bins: int = 2):
    rows = split_rows(spark, data_dir).select(*MODEL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = feat.fit_hours_bins(rows.filter(F.col("split") == "train"), bins)
    tables = build_text_tables(rows, stop_word_list(spark, data_dir), F.col("split") == "train", KEEP)
    return rows, fitted, tables


# --- Naive Bayes jobs --------------------------------------------------------------


def naive_bayes_text(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bins, tables = _split_setup(spark, data_dir)
    _, scored = text_nb(tables, bins)
    return scored.select("row_id", "split", "hours_class", "score_0", "score_1", "nb_pred")


def _dev_class_metrics(scored: DataFrame, pred: str) -> DataFrame:
    return metrics.class_metrics(scored.filter(F.col("split") == "dev"), pred, "hours_class")


def nb_dev_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does review text predict above-median playtime?  Dev accuracy and error direction."""
    rows, bins, tables = _split_setup(spark, data_dir)
    _, scored = text_nb(tables, bins)
    counts = rows.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "dev").alias("dev_rows")
    ).first()
    m = _dev_class_metrics(scored, "nb_pred")
    return m.select(
        F.lit(counts["train_rows"]).cast("long").alias("train_rows"),
        F.lit(counts["dev_rows"]).cast("long").alias("dev_rows"),
        "accuracy",
        "under_share",
        "over_share",
    )


def naive_bayes_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, bins, tables = _split_setup(spark, data_dir)
    _, scored = mixed_nb(tables, rows, bins, "train")
    return scored.select("row_id", "split", "hours_class", "prediction")


def nb_bins_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir).select(*MODEL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    tables = build_text_tables(rows, stop_word_list(spark, data_dir), F.col("split") == "train", KEEP)
    train = rows.filter(F.col("split") == "train")
    out = None
    for k in (2, 3, 4):
        bins = feat.fit_hours_bins(train, k)
        _, scored = text_nb(tables, bins)
        m = _dev_class_metrics(scored, "nb_pred").select(
            F.lit(k).alias("bins"), F.lit(bins.classes).alias("classes"), "accuracy", "under_share", "over_share"
        )
        out = m if out is None else out.unionByName(m)
    return out


def classify_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours class of reviews lacking hours, from text Naive Bayes fitted on all labelled rows."""
    raw = read_reviews(spark, data_dir)
    norm = normalize_missing(raw)
    labelled = cleaned_reviews(spark, data_dir).withColumn("split", F.lit("train"))
    unlabelled = norm.filter(
        F.col("hours").isNull() & F.col("text").isNotNull() & F.col("early_access").isNotNull()
    ).withColumn("split", F.lit("score"))
    rows = labelled.unionByName(unlabelled)
    bins = feat.fit_hours_bins(labelled, 2)
    tables = build_text_tables(rows, stop_word_list(spark, data_dir), F.col("split") == "train", KEEP)
    _, scored = text_nb(tables, bins)
    return scored.filter(F.col("split") == "score").select("row_id", "score_0", "score_1", "nb_pred")


def random_baseline(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy of a seeded uniform guess of the class on dev rows: the floor to beat."""
    rows = split_rows(spark, data_dir)
    bins = feat.fit_hours_bins(rows.filter(F.col("split") == "train"), 2)
    dev = rows.filter(F.col("split") == "dev").select(
        bins.label("hours").alias("hours_class"),
        F.floor(seeded_unit("row_id", seed, "baseline") * F.lit(bins.requested)).cast("int").alias("guess"),
    )
    return dev.agg(
        F.count("*").alias("dev_rows"),
        F.try_divide(F.count_if(F.col("guess") == F.col("hours_class")), F.count("*")).alias("accuracy"),
    )


# --- the stacked hours estimate ----------------------------------------------------


@dataclass
class StackedEstimate:
    train_rows: int
    dev_rows: int
    trimmed_rows: int
    nb_accuracy: float
    coefficients: dict
    predictions: DataFrame  # dev rows: row_id, hours, p, pred_hours


def _stacked_estimate(
    spark: SparkSession, data_dir: str, trim: bool = True, log: bool = True, shared=None
) -> StackedEstimate:
    if shared is None:
        shared = _stack_inputs(spark, data_dir)
    rows, nb_scored, nb_acc, counts, p90 = shared
    train = nb_scored.filter(F.col("split") == "train")
    fit_rows = train.filter(F.col("hours") <= F.lit(p90)) if trim else train
    scaler = feat.fit_length_scaler(fit_rows, F.col("length"))
    target = log_hours("hours") if log else F.col("hours")
    xs = {
        "z_length": scaler.z(F.col("length")),
        "nb_pred": F.col("nb_pred"),
        "early_access": F.col("early_access").cast("int"),
    }
    model = fit_least_squares(fit_rows, xs, target)
    dev = nb_scored.filter(F.col("split") == "dev")
    p = model.predict(xs)
    pred_hours = hours_from_log(p) if log else p
    preds = dev.select("row_id", "hours", p.alias("p"), pred_hours.alias("pred_hours"))
    trimmed = fit_rows.count() if trim else counts[0]
    return StackedEstimate(counts[0], counts[1], trimmed, nb_acc, {"intercept": model.intercept, **model.coefficients}, preds)


def _stack_inputs(spark: SparkSession, data_dir: str):
    rows, bins, tables = _split_setup(spark, data_dir)
    _, scored = text_nb(tables, bins)
    # Only the length of the text travels to the join, not the text.
    nb_scored = (
        rows.select("row_id", text_length("text").alias("length"), "early_access")
        .join(scored.select("row_id", "split", "hours", "hours_class", "nb_pred"), "row_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    dev_metrics = _dev_class_metrics(nb_scored, "nb_pred").first()
    c = rows.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "dev")).first()
    p90 = exact_percentiles(rows.filter(F.col("split") == "train"), "hours", [0.9])[0.9]
    return rows, nb_scored, dev_metrics["accuracy"], (c[0], c[1]), p90


def linear_regression_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    est = _stacked_estimate(spark, data_dir)
    rows = [(k, float(v)) for k, v in est.coefficients.items()]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _estimate_metrics(est: StackedEstimate) -> DataFrame:
    preds = est.predictions
    n = F.count("*")
    diff_h = F.col("pred_hours") - F.col("hours")
    diff_l = F.col("p") - log_hours("hours")
    return preds.agg(
        F.sqrt(F.avg(diff_h * diff_h)).alias("rmse_hours"),
        F.sqrt(F.avg(diff_l * diff_l)).alias("rmse_log"),
        F.try_divide(F.count_if(F.col("pred_hours") < F.col("hours")), n).alias("under_share"),
        F.try_divide(F.count_if(F.col("pred_hours") > F.col("hours")), n).alias("over_share"),
    )


def estimate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text Naive Bayes class stacked with length and early access into a regression on log hours."""
    est = _stacked_estimate(spark, data_dir)
    m = _estimate_metrics(est)
    return m.select(
        F.lit(est.train_rows).cast("long").alias("train_rows"),
        F.lit(est.dev_rows).cast("long").alias("dev_rows"),
        F.lit(est.trimmed_rows).cast("long").alias("trimmed_train_rows"),
        F.lit(est.nb_accuracy).cast("double").alias("nb_accuracy"),
        "rmse_hours",
        "rmse_log",
        "under_share",
        "over_share",
    )


def estimate_hours_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    shared = _stack_inputs(spark, data_dir)
    out = None
    for trim in (True, False):
        for log in (True, False):
            est = _stacked_estimate(spark, data_dir, trim, log, shared)
            m = _estimate_metrics(est).select(
                F.lit(trim).alias("trim"), F.lit(log).alias("log"), "rmse_hours", "under_share", "over_share"
            )
            out = m if out is None else out.unionByName(m)
    return out


# --- era transfer --------------------------------------------------------------------


def temporal_transfer(spark: SparkSession, data_dir: str, last_early_year: int = 2014) -> DataFrame:
    """Mixed Naive Bayes trained on one review era and tested on the other, both ways."""
    dated = with_year(cleaned_reviews(spark, data_dir)).filter(F.col("year").isNotNull())
    rows = dated.withColumn(
        "split", F.when(F.col("year") <= F.lit(last_early_year), "early").otherwise("late")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    bins = feat.fit_hours_bins(rows.filter(F.col("split") == "early"), 2)
    words = stop_word_list(spark, data_dir)
    terms = count_terms(rows, words, KEEP)
    out = None
    for direction, fit_era, test_era in (("early_to_late", "early", "late"), ("late_to_early", "late", "early")):
        tables = build_text_tables(rows, words, F.col("split") == fit_era, KEEP, terms)
        _, scored = mixed_nb(tables, rows, bins, fit_era)
        test = scored.filter(F.col("split") == test_era)
        m = metrics.class_metrics(test, "prediction", "hours_class")
        train_n = rows.filter(F.col("split") == fit_era).count()
        part = m.select(
            F.lit(direction).alias("direction"),
            F.lit(train_n).cast("long").alias("train_rows"),
            F.col("rows").cast("long").alias("test_rows"),
            "accuracy",
            "under_share",
            "over_share",
        )
        out = part if out is None else out.unionByName(part)
    return out


# --- classifier comparison -------------------------------------------------------------


@dataclass
class ClassifierSetup:
    rows: DataFrame  # trimmed train + dev, with split and hours_class
    bins: feat.HoursBins
    tables: TextTables
    cut: float
    top_terms: DataFrame  # the terms that trees see, numbered


def classifier_setup(
    spark: SparkSession, data_dir: str, trim_q: float = 0.8, tree_terms: int = trees.DEFAULT_TEXT_FEATURES
) -> ClassifierSetup:
    rows = split_rows(spark, data_dir).select(*MODEL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    cut = exact_percentiles(train, "hours", [trim_q])[trim_q]
    kept = rows.filter((F.col("split") == "dev") | (F.col("hours") <= F.lit(cut)))
    bins = feat.fit_hours_bins(kept.filter(F.col("split") == "train"), 2)
    kept = kept.withColumn("hours_class", bins.label("hours"))
    tables = build_text_tables(kept, stop_word_list(spark, data_dir), F.col("split") == "train", KEEP)
    return ClassifierSetup(kept, bins, tables, cut, feat.top_terms(tables.vocab.idf, tree_terms))


def _tree_frame(setup: ClassifierSetup) -> tuple[DataFrame, int]:
    size = setup.top_terms.count()
    frame = trees.text_vectors(setup.tables.weights, setup.rows, setup.top_terms, size, ["split", "hours_class"])
    return frame.persist(StorageLevel.MEMORY_AND_DISK), size


def _tree_predictions(setup: ClassifierSetup, estimator, data: tuple[DataFrame, int] | None = None):
    """Fit the feature pipeline with ``estimator`` on train rows; predict dev rows."""
    data, size = _tree_frame(setup) if data is None else data
    model = trees.feature_pipeline(estimator, size).fit(data.filter(F.col("split") == "train"))
    dev = model.transform(data.filter(F.col("split") == "dev"))
    return dev.select("row_id", "hours_class", F.col("prediction").cast("int").alias("prediction")), model


def random_forest_classes(
    spark: SparkSession, data_dir: str, tree_terms: int = trees.DEFAULT_TEXT_FEATURES
) -> DataFrame:
    """A forest's hours class of every dev row; it sees the ``tree_terms`` most frequent terms."""
    setup = classifier_setup(spark, data_dir, tree_terms=tree_terms)
    preds, _ = _tree_predictions(setup, trees.random_forest("hours_class"))
    return preds


def boosted_trees_classes(
    spark: SparkSession, data_dir: str, tree_terms: int = trees.DEFAULT_TEXT_FEATURES
) -> DataFrame:
    """Boosted trees' hours class of every dev row; they see the ``tree_terms`` most frequent terms."""
    setup = classifier_setup(spark, data_dir, tree_terms=tree_terms)
    preds, _ = _tree_predictions(setup, trees.boosted_trees("hours_class", setup.bins.classes))
    return preds


def classifier_base(spark: SparkSession, data_dir: str) -> str:
    """Where classifiers selected on ``data_dir`` are published."""
    return base_dir(spark, "selected_classifier", table_path(data_dir, "reviews"), classifier_store.FORMAT)


def compare_classifiers(
    spark: SparkSession, data_dir: str, tree_terms: int = trees.DEFAULT_TEXT_FEATURES
) -> DataFrame:
    """Score Naive Bayes, a forest and boosted trees on dev; keep and save the most accurate."""
    setup = classifier_setup(spark, data_dir, tree_terms=tree_terms)
    nb_model, nb_scored = mixed_nb(setup.tables, setup.rows, setup.bins, "train")
    candidates = [
        ("naive_bayes", nb_scored.filter(F.col("split") == "dev").select("row_id", "hours_class", "prediction"), nb_model),
    ]
    frame = _tree_frame(setup)
    rf_preds, rf_model = _tree_predictions(setup, trees.random_forest("hours_class"), frame)
    candidates.append(("random_forest", rf_preds, rf_model))
    gbt_preds, gbt_model = _tree_predictions(setup, trees.boosted_trees("hours_class", setup.bins.classes), frame)
    candidates.append(("gradient_boosting", gbt_preds, gbt_model))
    dev = setup.rows.filter(F.col("split") == "dev").select(
        "row_id",
        "hours_class",
        F.floor(seeded_unit("row_id", 42, "baseline") * F.lit(setup.bins.requested)).cast("int").alias("prediction"),
    )
    # Every candidate's dev predictions, tagged, scored in one aggregation.
    tagged = [p.select(F.lit(n).alias("model"), "hours_class", "prediction") for n, p, _ in candidates]
    tagged.append(dev.select(F.lit("random").alias("model"), "hours_class", "prediction"))
    scored_all = tagged[0]
    for t in tagged[1:]:
        scored_all = scored_all.unionByName(t)
    n = F.count("*")
    by_model = {
        r["model"]: r
        for r in scored_all.groupBy("model")
        .agg(
            F.try_divide(F.count_if(F.col("prediction") == F.col("hours_class")), n).alias("accuracy"),
            F.try_divide(F.count_if(F.col("prediction") < F.col("hours_class")), n).alias("under_share"),
            F.try_divide(F.count_if(F.col("prediction") > F.col("hours_class")), n).alias("over_share"),
        )
        .collect()
    }
    results = [
        (name, by_model[name]["accuracy"], by_model[name]["under_share"], by_model[name]["over_share"])
        for name, _, _ in candidates
    ]
    rnd = by_model["random"]
    # Highest dev accuracy wins; ties go to the earlier candidate.
    best = max(range(len(results)), key=lambda i: (results[i][1] if results[i][1] is not None else -1.0, -i))
    name, _, _, _ = results[best]
    model = candidates[best][2]
    base = classifier_base(spark, data_dir)
    out = new_attempt(base)
    classifier_store.save(out, name, model, setup)
    publish(spark, base, out)
    rows = [(n, a, u, o, i == best) for i, (n, a, u, o) in enumerate(results)]
    rows.append(("random", rnd["accuracy"], rnd["under_share"], rnd["over_share"], False))
    return spark.createDataFrame(
        rows, "model string, accuracy double, under_share double, over_share double, selected boolean"
    )

