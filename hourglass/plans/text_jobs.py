"""Text feature jobs: folding, tokens, stop words, vocabulary, IDF, TF-IDF, bins, length.

All jobs read the review table (and the stop-word table) from ``data_dir``.
Vocabularies, IDF weights, class edges and scalers are fitted on the train part
of the ordered 80/20 split of the cleaned reviews and applied to every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.text import fold_to_ascii, remove_words, text_length, tokenize
from hourglass.operators import features as feat
from hourglass.operators import ordering
from hourglass.plans.review_jobs import cleaned_reviews, trim_by_percentile
from hourglass.sources.tables import read_stop_words


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    return feat.load_stop_words(read_stop_words(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews with the ordered ``split`` column."""
    return ordering.ordered_split(cleaned_reviews(spark, data_dir))


@dataclass
class TextTables:
    """Term counts, fitted vocabulary and TF-IDF weights of one set of rows.

    ``terms`` and ``weights`` carry ``row_id`` plus the ``keep`` columns and are
    persisted, because fitting and scoring both read them.
    """

    terms: DataFrame
    vocab: feat.TextFeatures
    weights: DataFrame
    keep: list[str]

    def release(self) -> None:
        for df in (self.terms, self.weights, self.vocab.idf):
            df.unpersist()


def count_terms(rows: DataFrame, stop_words: list[str], keep: list[str]) -> DataFrame:
    """Per (row, term) counts of ``rows``, persisted for repeated fits."""
    return feat.term_rows_of(rows, stop_words, keep).persist(StorageLevel.MEMORY_AND_DISK)


def build_text_tables(
    rows: DataFrame, stop_words: list[str], is_fit: Column, keep: list[str], terms: DataFrame | None = None
) -> TextTables:
    """Tokenize ``rows``, fit the vocabulary on rows where ``is_fit`` holds, weight all rows.

    ``terms`` (from :func:`count_terms`) lets several fits share one tokenization.
    """
    if terms is None:
        terms = count_terms(rows, stop_words, keep)
    vocab = feat.fit_text_features(terms, is_fit)
    weights = feat.tfidf(terms, vocab.idf, keep).persist(StorageLevel.MEMORY_AND_DISK)
    return TextTables(terms, vocab, weights, keep)


def split_text_tables(spark: SparkSession, data_dir: str) -> TextTables:
    rows = split_rows(spark, data_dir)
    return build_text_tables(rows, stop_word_list(spark, data_dir), F.col("split") == "train", ["split", "hours"])


# --- jobs -----------------------------------------------------------------------


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_reviews(spark, data_dir).select("row_id", fold_to_ascii("text").alias("norm_text"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_reviews(spark, data_dir).select("row_id", tokenize(fold_to_ascii("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    words = stop_word_list(spark, data_dir)
    return cleaned_reviews(spark, data_dir).select(
        "row_id", remove_words(tokenize(fold_to_ascii("text")), words).alias("tokens")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = split_text_tables(spark, data_dir)
    return t.weights.filter(F.col("term").isNotNull()).select("row_id", "term", "count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_text_tables(spark, data_dir).vocab.idf.select("term", "doc_freq", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = split_text_tables(spark, data_dir)
    return t.weights.filter(F.col("term").isNotNull()).select("row_id", "term", "weight")


def quantile_bins(spark: SparkSession, data_dir: str, bins: int = 2) -> DataFrame:
    rows = split_rows(spark, data_dir)
    fitted = feat.fit_hours_bins(rows.filter(F.col("split") == "train"), bins)
    return rows.select("row_id", "split", fitted.label("hours").alias("hours_class"))


def standardize_length(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    kept, _ = trim_by_percentile(rows.filter(F.col("split") == "train"), 0.9)
    scaler = feat.fit_length_scaler(kept)
    return rows.select(
        "row_id", text_length("text").alias("length"), scaler.z(text_length("text")).alias("z_length")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    t = build_text_tables(rows, stop_word_list(spark, data_dir), F.col("split") == "train", ["split", "hours"])
    return feat.assemble_long(t.weights, rows, []).select("row_id", "feature", "value")


def class_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text length and early-access share per hours class, the signals the stacked estimate uses."""
    from hourglass.operators.summaries import class_length_profile as profile

    rows = split_rows(spark, data_dir)
    fitted = feat.fit_hours_bins(rows.filter(F.col("split") == "train"), 2)
    return profile(rows.withColumn("hours_class", fitted.label("hours")))
