"""Schemas and fixed vocabularies of the review data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The review table: one row per review, ``row_id`` carrying file order.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("early_access", T.BooleanType()),
        T.StructField("date", T.StringType()),
        T.StructField("products", T.DoubleType()),
        T.StructField("page_order", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("found_funny", T.DoubleType()),
        T.StructField("compensation", T.StringType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]
DATA_COLUMNS = [c for c in REVIEW_COLUMNS if c != "row_id"]

# Raw review files: one Python dict literal per line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

INGESTED_SCHEMA = T.StructType(
    [REVIEW_SCHEMA["row_id"], LINES_SCHEMA["file_name"], LINES_SCHEMA["line_no"]]
    + [f for f in REVIEW_SCHEMA.fields if f.name != "row_id"]
)

# Columns every model needs; a row missing any of them is dropped by cleaning.
REQUIRED_COLUMNS = ["hours", "early_access", "text"]

# Numeric columns described by the quality report (booleans are not numeric here).
NUMERIC_COLUMNS = ["hours", "products", "page_order", "page", "found_funny"]

# The 29 characters Python's str.strip() removes: tab, newline, U+000B, U+000C,
# carriage return, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
