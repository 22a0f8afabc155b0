"""Fitted feature transforms: hours classes, vocabulary, IDF, TF-IDF, length z-scores.

Text features are kept relational, in long form ``(row_id, term, value)``, so the
vocabulary has no size cap and grows with the data.  The plan shuffles review
tokens once, by ``row_id``; counting terms per row, the per-row L2 norm and the
per-row model scores downstream all reuse that partitioning.  Vocabulary tables
join by broadcast when their size is proven small, else by a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.text import count_words, text_length
from hourglass.operators.joins import join_lookup
from hourglass.operators.ordering import exact_percentiles

# Smallest gap between two kept class edges.
EDGE_TOLERANCE = 1e-8
# Largest stop-word list embedded into the plan as a literal.
MAX_STOP_WORDS = 100_000


# --- stop words and tokens ----------------------------------------------------


def load_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The stop-word list as Python strings; refuses lists too large to embed."""
    rows = stop_words.select(column).filter(F.col(column).isNotNull()).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list exceeds {MAX_STOP_WORDS} words")
    return [r[0] for r in rows]


# --- hours classes --------------------------------------------------------------


@dataclass(frozen=True)
class HoursBins:
    """Equal-frequency class edges; ``inner`` are the kept edges other than the ends."""

    edges: tuple[float, ...]
    kept: tuple[float, ...]

    @property
    def inner(self) -> tuple[float, ...]:
        return self.kept[1:-1] if len(self.kept) > 2 else ()

    @property
    def classes(self) -> int:
        return len(self.inner) + 1

    @property
    def requested(self) -> int:
        """Bins asked for; ``classes`` is lower where edges merged."""
        return len(self.edges) - 1

    def label(self, hours: Column | str) -> Column:
        h = F.col(hours) if isinstance(hours, str) else hours
        out = F.lit(0)
        for e in self.inner:
            out = out + F.when(h >= F.lit(e), 1).otherwise(0)
        return out.cast("int")


def fit_hours_bins(train: DataFrame, bins: int = 2, col: str = "hours") -> HoursBins:
    """Edges at the interpolated quantiles i/bins of ``col``; edges closer than 1e-8 merge."""
    qs = [i / bins for i in range(bins + 1)]
    pct = exact_percentiles(train, col, qs)
    edges = tuple(pct[q] for q in qs)
    kept = [edges[0]]
    for e in edges[1:]:
        if e - kept[-1] > EDGE_TOLERANCE:
            kept.append(e)
    if len(kept) == 1:
        kept.append(edges[-1])
    return HoursBins(edges, tuple(kept))


# --- vocabulary, term counts, TF-IDF --------------------------------------------


def spread_rows(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Hash-partition ``rows`` by ``row_id`` when the input has fewer partitions than cores.

    Tokenizing is the costly per-row step.  On a large input it runs in the
    many scan tasks and the counted words are shuffled afterwards; on an input
    of a few files the same single shuffle moves before tokenizing instead, so
    every core takes part.  Returns the rows and whether they are now
    partitioned by ``row_id``.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= cores:
        return rows, False
    return rows.repartition(cores, "row_id"), True


def term_rows_of(rows: DataFrame, stop_words: list[str], keep: list[str]) -> DataFrame:
    """Per (row, term) counts of ``text``, keyed by the unique ``row_id`` plus the ``keep`` columns.

    Rows are hash-partitioned by ``row_id`` once, so the norm window and per-row scores
    later need no exchange.  A row without tokens keeps one row with a NULL term, so it
    is never lost.
    """
    cols = ["row_id"] + [c for c in keep if c != "row_id"]
    spread, partitioned = spread_rows(rows.select(*dict.fromkeys([*cols, "text"])))
    counted = spread.select(*cols, count_words("text", stop_words).alias("_terms"))
    if not partitioned:
        counted = counted.repartition("row_id")
    return counted.select(*cols, F.inline_outer("_terms"))


def fit_idf(train_terms: DataFrame, train_rows: int) -> DataFrame:
    """Vocabulary of the train rows with document frequency and smoothed IDF.

    idf = ln((1 + N) / (1 + doc_freq)) + 1 with N the number of train rows,
    including rows without tokens.
    """
    n = float(train_rows)
    return (
        train_terms.filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
        .withColumn("idf", F.log((F.lit(1.0 + n)) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0))
    )


def tfidf(terms: DataFrame, idf: DataFrame, keep: list[str]) -> DataFrame:
    """L2-normalised count x idf per (row, term); unseen terms are dropped before the norm.

    Rows without any vocabulary term keep one row with NULL ``term`` and
    ``weight``, so callers that score every row see them.
    """
    cols = ["row_id"] + [c for c in keep if c != "row_id"]
    joined = join_lookup(terms, idf.select("term", "idf"), "term", "left")
    raw = joined.withColumn("raw", F.col("count") * F.col("idf"))
    # The window needs rows sorted by their id alone, which Spark does without comparing terms.
    # Of a row whose terms are all unseen, the first stays as a placeholder.
    row = Window.partitionBy("row_id")
    with_norm = raw.withColumn("_sq", F.sum(F.col("raw") * F.col("raw")).over(row)).withColumn(
        "_first", F.first("term").over(row)
    )
    kept = with_norm.filter(F.col("raw").isNotNull() | (F.col("_sq").isNull() & F.col("term").eqNullSafe(F.col("_first"))))
    return kept.select(
        *cols,
        F.when(F.col("raw").isNotNull(), F.col("term")).alias("term"),
        F.when(F.col("raw").isNotNull(), F.col("count")).alias("count"),
        (F.col("raw") / F.sqrt(F.col("_sq"))).alias("weight"),
    )


# --- length z-scores --------------------------------------------------------------


@dataclass(frozen=True)
class LengthScaler:
    mean: float
    sd: float

    def z(self, length: Column | str) -> Column:
        c = F.col(length) if isinstance(length, str) else length
        return (c.cast("double") - F.lit(self.mean)) / F.lit(self.sd)


def fit_length_scaler(fit_rows: DataFrame, length: Column | None = None) -> LengthScaler:
    """Mean and population deviation of text length (1 when the deviation is 0).

    ``length`` defaults to the code-point length of the ``text`` column.
    """
    length = text_length("text") if length is None else length
    row = fit_rows.agg(F.avg(length).alias("m"), F.stddev_pop(length).alias("s")).first()
    if row["m"] is None:
        raise ValueError("no rows to fit the length scaler")
    sd = row["s"] if row["s"] is not None and row["s"] > 0 else 1.0
    return LengthScaler(float(row["m"]), float(sd))


# --- the text featurizer ------------------------------------------------------------


@dataclass
class TextFeatures:
    """A fitted vocabulary: the IDF table and the number of fitting rows."""

    idf: DataFrame
    train_rows: int

    def vocabulary_size(self) -> int:
        return self.idf.count()


def fit_text_features(terms: DataFrame, is_train: Column) -> TextFeatures:
    """Fit vocabulary and IDF on the rows of ``terms`` selected by ``is_train``."""
    train_terms = terms.filter(is_train)
    n = train_terms.select("row_id").distinct().count()
    idf = fit_idf(train_terms, n).persist(StorageLevel.MEMORY_AND_DISK)
    return TextFeatures(idf, n)


def length_and_flag_features(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The two non-text features of every row, in long form: '#length' and '#early_access'."""
    cols = ["row_id"] + [c for c in keep if c != "row_id"]
    return rows.select(
        *cols,
        F.inline(
            F.array(
                F.struct(F.lit("#length").alias("feature"), text_length("text").cast("double").alias("value")),
                F.struct(
                    F.lit("#early_access").alias("feature"),
                    F.when(F.col("early_access"), 1.0).otherwise(0.0).alias("value"),
                ),
            )
        ),
    )


def assemble_long(weights: DataFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """TF-IDF weights plus the length and early-access features, one row per (row, feature)."""
    cols = ["row_id"] + [c for c in keep if c != "row_id"]
    text = weights.filter(F.col("term").isNotNull()).select(
        *cols, F.col("term").alias("feature"), F.col("weight").alias("value")
    )
    return text.unionByName(length_and_flag_features(rows, keep))


def top_terms(idf: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` terms of highest document frequency (ties by term) with a dense index.

    A distributed top-k (``TakeOrderedAndProject``) picks at most ``limit`` rows;
    only those reach the driver to be numbered.
    """
    top = idf.orderBy(F.desc("doc_freq"), F.asc("term")).limit(limit).select("term").collect()
    spark = idf.sparkSession
    return spark.createDataFrame([(r["term"], i) for i, r in enumerate(top)], "term string, index int")

