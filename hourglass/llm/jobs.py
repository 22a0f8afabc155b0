"""The corpus operators applied to a folder of Parquet tables, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.config import fresh_dir
from hourglass.llm.bpe import encode_and_decode
from hourglass.llm.decontamination import benchmark_overlaps
from hourglass.llm.main_text import main_text
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.repeated_passages import drop_repeated_passages
from hourglass.llm.repeated_strings import drop_repeated_strings
from hourglass.llm.tables import saved
from hourglass.llm.token_alignment import align_tokens, piece_model
from hourglass.llm.token_counts import token_counts
from hourglass.llm.token_files import read_token_files, write_token_files
from hourglass.llm.tokenizer_words import vocabulary_text
from hourglass.llm.toxicity import fit_toxicity, toxicity_scores
from hourglass.llm.vector_search import nearest_vectors
from hourglass.llm.web_archive import read_archives, write_archives
from hourglass.llm.whitening import whiten
from hourglass.sources.tables import read_table

#: Texts of more tokens than a model's context holds are reported.
TOKEN_LIMIT = 2048


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles, and which one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text(pages, id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of fifty or more words that earlier documents already hold."""
    cleaned = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items in runs of ten words or as whole short items."""
    found = benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("item_ids") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds the context of a model."""
    counts = token_counts(read_table(spark, data_dir, "documents"), vocabulary_text("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_text("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all web pages and lists the records that the archives hold."""
    path = fresh_dir(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)
    return records.select(
        F.col("id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def _held_out(doc_id: str) -> Column:
    """Whether a document is kept from training, to measure the classifier on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = toxicity_scores(documents, fit_toxicity(documents, labels.filter(~_held_out("doc_id"))))
    return scores.select(
        "doc_id",
        F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def document_token_files(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Writes all documents as files of token ids and lists where each one lies, with a checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_text("byte_bpe_50k.json"), end_id)
    files = read_token_files(spark, path)
    files = saved(files.select("part", "id", "position", "n_tokens", F.crc32("tokens").alias("ids_crc32")), "token-files")
    # A file's tokens begin behind those of all earlier files, of which there is one row each.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return files.join(before, "part").select(
        F.col("id").alias("doc_id"), (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    documents = read_table(spark, data_dir, "documents")
    return align_tokens(documents, vocabulary_text("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest uncorrelated directions of all embeddings, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are gone."""
    cut = drop_repeated_strings(read_table(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
