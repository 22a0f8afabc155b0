"""Removal of passages that were seen before, found as content-defined spans of lines.

From every line on, the shortest span of lines with enough words is hashed, and up to
every line the shortest one that ends there.  Where such spans begin and end depends on
their own lines only, so inserted or deleted lines elsewhere change none of them.  Any
passage of enough words is made up of these spans: it is repeated exactly where each of
them has an earlier occurrence, whatever documents their single lines occur in first.
Neighbouring spans with neighbouring first occurrences become one match, whose text is
compared by SHA-256 before it is removed.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.spans import merged_spans
from hourglass.llm.tables import saved
from hourglass.operators.joins import join_lookup


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _shortest_spans(min_words: int) -> str:
    """SQL for the shortest spans of at least ``min_words`` words from each line on and up to each line.

    ``sizes`` has the words of each line.  ``owners`` names the line of each word, and
    ``past`` the number of words before each line and, at its end, of all lines.
    """
    owners = "flatten(transform(sizes, (words, i) -> array_repeat(i, words)))"
    marked = "flatten(transform(sizes, (words, i) -> array_repeat(i, words + 1)))"
    firsts = _let("marked", marked, "filter(sequence(0, size(marked) - 1), w -> w = 0 or get(marked, w) != get(marked, w - 1))")
    past = f"concat(transform({firsts}, (first, i) -> first - i), array(size(owners)))"
    ends = f"transform(sizes, (words, i) -> get(owners, get(past, i) + {min_words - 1}) + 1)"
    spans = f"""
        concat(
            filter(transform(ends, (e, i) -> named_struct('begin', i, 'end', e)), s -> s.end is not null),
            filter(
                transform(sizes, (words, i) -> named_struct('begin', get(owners, get(past, i + 1) - {min_words}), 'end', i + 1)),
                s -> s.begin is not null and get(ends, s.begin) != s.end
            )
        )
    """
    return _let("owners", owners, _let("past", past, _let("ends", ends, spans)))


#: Sorted stretches with overlapping and touching ones made one.
_MERGED = """
    aggregate({spans}, cast(array() as array<struct<begin: int, end: int>>), (done, s) ->
        if(s.begin <= get(done, size(done) - 1).end,
            concat(slice(done, 1, size(done) - 1), array(named_struct(
                'begin', get(done, size(done) - 1).begin, 'end', greatest(get(done, size(done) - 1).end, s.end)))),
            concat(done, array(s))))
"""


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """``docs`` without the lines of passages that occur earlier, and ``removed_lines``.

    A passage is a run of whole lines with at least ``min_words`` words, separated by
    white space.  Its first occurrence, by id and then by line, stays; every other one
    that doesn't overlap it is removed.  ``removed_lines`` lists the removed stretches as ``[begin, end)`` line
    numbers from 0; it replaces an input column of that name.

    * One row comes back per input row with all its columns; a null text stays null.
    * Rows without an id are returned as they are and are no source of matches.
    * Rows that repeat an id and a text are the same document and don't remove each other.
    """
    text = F.col("row")[text_col].cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    texts = rows.select("id", F.split(text, "\n").alias("lines")).dropna()
    lines = saved(
        texts.select(
            "id",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("sizes"),
        ),
        "lines",
    )

    spans = lines.select("id", "hashes", F.explode(F.expr(_shortest_spans(max(1, int(min_words))))).alias("span"))
    spans = spans.select("id", "span.begin", "span.end", F.expr("xxhash64(slice(hashes, span.begin + 1, span.end - span.begin))").alias("key"))
    origins = spans.groupBy("key").agg(F.min(F.struct("id", "begin")).alias("origin"), F.count("*").alias("times"))
    repeats = spans.join(origins.filter("times > 1"), "key")
    repeats = repeats.filter("id != origin.id or origin.begin + end - begin <= begin")
    shift = F.col("origin.begin") - F.col("begin")
    repeats = repeats.select("id", F.col("origin.id").alias("origin_id"), shift.alias("shift"), "begin", "end")
    matches = merged_spans(repeats, ["id", "origin_id", "shift"])
    matches = saved(matches.select("id", "begin", "end", "origin_id", (F.col("begin") + F.col("shift")).alias("origin_begin")), "matches")

    # The digest of the first occurrence's own text goes along, so that equal short hashes alone remove nothing.
    digest = F.expr("sha2(array_join(slice(lines, origin_begin + 1, length), '\\n'), 256)")
    wanted = matches.select("origin_id", "origin_begin", (F.col("end") - F.col("begin")).alias("length")).distinct()
    originals = join_lookup(texts.withColumnRenamed("id", "origin_id"), wanted.select("origin_id").distinct(), "origin_id", "left_semi")
    passages = wanted.join(originals, "origin_id").select("origin_id", "origin_begin", "length", digest.alias("digest"))
    claims = (
        matches.withColumn("length", F.col("end") - F.col("begin"))
        .join(passages, ["origin_id", "origin_begin", "length"])
        .groupBy("id")
        .agg(F.collect_set(F.struct("begin", "end", "digest")).alias("claims"))
    )
    checked = "filter(claims, c -> sha2(array_join(slice(lines, c.begin + 1, c.end - c.begin), '\\n'), 256) = c.digest)"
    bare = f"array_sort(transform({checked}, c -> named_struct('begin', c.begin, 'end', c.end)))"
    kept = "filter(lines, (line, i) -> not exists(removed, r -> i >= r.begin and i < r.end))"
    cleaned = (
        rows.join(claims, "id", "left")
        .withColumn("lines", F.when(F.col("claims").isNotNull(), F.split(text, "\n")))
        .withColumn("removed", F.expr(f"coalesce({_MERGED.format(spans=bare)}, array())"))
        .withColumn("cleaned", F.when(F.size("removed") > 0, F.expr(f"array_join({kept}, '\\n')")).otherwise(text))
    )
    columns = [F.col("cleaned").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*columns, F.col("removed").alias("removed_lines"))
