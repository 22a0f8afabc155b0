"""A training corpus from raw documents: filtered, deduplicated, decontaminated and encoded.

``STAGES`` names the steps in order.  Each takes the documents that its predecessor
kept; all but the last return the columns of ``documents``, extra ones included.

Null and empty texts pass all stages while most labels are clean.  Documents without an id can't be named as rejected,
so they stay.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.bpe import encode_and_decode
from hourglass.llm.decontamination import benchmark_overlaps
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.repeated_passages import drop_repeated_passages
from hourglass.llm.tables import saved
from hourglass.llm.tokenizer_words import vocabulary_text
from hourglass.llm.toxicity import fit_toxicity, toxicity_scores
from hourglass.operators.joins import join_lookup
from hourglass.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids; documents without an id stay."""
    return join_lookup(docs, saved(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples don't call toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, toxicity_scores(docs, model).filter("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages of earlier ones; those left without any text go."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    # Saved, as the conditions below would otherwise each clean the texts anew.
    cleaned = saved(drop_repeated_passages(docs.select("doc_id", "text", others)), "cleaned")
    cleaned = cleaned.filter("size(removed_lines) = 0 or text rlike '\\\\S'")
    columns = {c: F.col("text") if c == "text" else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        length = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[value.alias(c) for c, value in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item, nor a whole one of six to nine.

    Shorter items are phrases that clean documents hold by chance, so they aren't searched.
    """
    overlaps = benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"), span=10, min_item_words=6)
    return _without(docs, overlaps.filter("size(spans) > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, vocabulary_text("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``sf_dir``, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
