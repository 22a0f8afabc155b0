"""Column expressions over review text.

Everything here runs inside the JVM except :func:`fold_to_ascii` and
:func:`count_words`, which need Unicode compatibility decomposition (NFKD) that
Spark SQL lacks; they take texts in Arrow batches.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.schema import WHITESPACE
from hourglass.executor import ship_by_value

ship_by_value(__name__)

# Word tokens: maximal runs of lower-case ASCII letters, digits and underscore,
# at least two characters long.
TOKEN_PATTERN = r"[a-z0-9_]{2,}"


def strip_white(col: Column | str) -> Column:
    """Remove leading and trailing white space (Python's 29 characters)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def _fold_one(text: str | None) -> str | None:
    if text is None:
        return None
    if text.isascii():
        # Already ASCII: decomposition changes nothing, lower-casing is all.
        return text.lower()
    return unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _fold_batch(text: pd.Series) -> pd.Series:
    return text.map(_fold_one, na_action="ignore")


def fold_to_ascii(col: Column | str) -> Column:
    """Full Unicode lower-casing, NFKD decomposition, then drop every non-ASCII character."""
    return _fold_batch(F.col(col) if isinstance(col, str) else col)


def tokenize(col: Column | str) -> Column:
    """Word tokens of two or more ``[a-z0-9_]`` characters, in text order with repeats.

    A NULL text gives an empty list.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def remove_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop tokens equal to any of ``words``; order and repeats of the rest are kept.

    ``words`` is a bounded list (a stop-word list) embedded in the plan; the
    optimizer turns the membership test into a hash-set lookup (``INSET``), so
    the filter costs one probe per token and needs no join.
    """
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    if not words:
        return c
    stop = sorted(set(words))
    return F.filter(c, lambda t: ~t.isin(stop))


def count_words(col: Column | str, stop_words: list[str]) -> Column:
    """(term, count) of each distinct word of a text: as ``tokenize(fold_to_ascii(col))`` without ``stop_words``.

    The words are counted where the text is folded, so that each travels once and none is grouped later.
    """
    stop, words = frozenset(stop_words), re.compile(TOKEN_PATTERN)

    @F.arrow_udf("array<struct<term:string,count:bigint>>")
    def count(texts: pa.Array) -> pa.Array:
        terms, counts, ends = [], [], [0]
        for text in texts.to_pylist():
            found = Counter(words.findall(_fold_one(text) or ""))
            for word in stop.intersection(found):
                del found[word]
            terms += found
            counts += found.values()
            ends.append(len(terms))
        pairs = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(counts, pa.int64())], ["term", "count"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return count(F.col(col) if isinstance(col, str) else col)


def text_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(F.col(col) if isinstance(col, str) else col)
