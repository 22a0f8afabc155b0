"""Cleaning, profiling and duplicate semantics on small hand-built rows with odd values."""

from __future__ import annotations

import math

import pytest

from hourglass.functions.values import extract_year
from hourglass.operators import cleaning, duplicates, profiling
from hourglass.schema import REVIEW_SCHEMA

NAN = float("nan")


def _reviews(spark, rows):
    full = []
    for r in rows:
        base = dict(
            row_id=None, username="u", product_id="p", text="t", hours=1.0, early_access=False, date="2015-01-01",
            products=1.0, page_order=0, page=1, found_funny=None, compensation=None,
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in REVIEW_SCHEMA.fields))
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_clean_strips_every_white_space_kind_and_drops_blanks(spark):
    # Rows made up for the test: padding with tab, newline, no-break space, ideographic space.
    df = _reviews(
        spark,
        [
            dict(row_id=0, text="\t\n great ", username="　ann "),
            dict(row_id=1, text="   　"),  # only white space: dropped
            dict(row_id=2, hours=NAN),  # NaN hours: dropped
            dict(row_id=3, early_access=None),  # missing flag: dropped
            dict(row_id=4, username=None, products=NAN, text="in\tside"),  # kept; NaN products -> NULL
            dict(row_id=5, text=""),
        ],
    )
    out = {r["row_id"]: r for r in cleaning.clean(df).collect()}
    assert sorted(out) == [0, 4]
    assert out[0]["text"] == "great" and out[0]["username"] == "ann"
    assert out[4]["username"] is None and out[4]["products"] is None and out[4]["text"] == "in\tside"


def test_drop_missing_required_keeps_blank_text(spark):
    df = _reviews(spark, [dict(row_id=0, text="   "), dict(row_id=1, hours=NAN), dict(row_id=2, text=None)])
    assert [r["row_id"] for r in cleaning.drop_missing_required(df).collect()] == [0]


def test_absent_required_column_is_named(spark):
    df = _reviews(spark, [dict(row_id=0)]).drop("hours", "text")
    with pytest.raises(ValueError, match="hours, text"):
        cleaning.clean(df)
    present = {r["column"]: r["present"] for r in cleaning.missing_required_columns(spark, df).collect()}
    assert present == {"hours": False, "early_access": True, "text": False}


def test_empty_table_profiles(spark):
    df = _reviews(spark, [dict(row_id=0)]).limit(0)
    assert profiling.row_counts(df).first().asDict() == {
        "rows_before": 0, "rows_after": 0, "rows_dropped": 0, "train_rows": 0, "dev_rows": 0
    }
    desc = {r["column"]: r for r in profiling.describe_numeric(df).collect()}
    assert desc["hours"]["count"] == 0 and desc["hours"]["min"] is None
    assert profiling.duplicate_rows(df).first().asDict() == {"duplicate_rows": 0, "groups": 0}


def test_duplicates_treat_null_nan_and_signed_zero_as_equal(spark):
    df = _reviews(
        spark,
        [
            dict(row_id=7, hours=NAN, username=None),
            dict(row_id=3, hours=NAN, username=None),
            dict(row_id=5, hours=0.0),
            dict(row_id=9, hours=-0.0),
            dict(row_id=1, hours=0.0, username=" u"),  # padding matters: no twin
        ],
    )
    cols = [c for c in df.columns if c != "row_id"]
    counts = duplicates.duplicate_counts(df, cols).first()
    assert (counts["duplicate_rows"], counts["groups"]) == (4, 2)
    kept = sorted(r["row_id"] for r in duplicates.drop_duplicates_first(df, cols).collect())
    assert kept == [1, 3, 5]
    groups = sorted((r["first_id"], r["ids"]) for r in duplicates.exact_groups(df, cols, with_ids=True).collect())
    assert groups == [(3, [3, 7]), (5, [5, 9])]


def test_duplicate_users_counts_null_as_one_user(spark):
    df = _reviews(spark, [dict(row_id=i, username=u) for i, u in enumerate(["a", "a", None, None, " a", "A"])])
    r = profiling.duplicate_users(df).first()
    assert (r["duplicate_users"], r["distinct_users"]) == (2, 4)


def test_columns_and_rows_with_missing(spark):
    df = _reviews(spark, [dict(row_id=0, date=" "), dict(row_id=1, found_funny=2.0, compensation="x", date="2016")])
    cols = {r["column"]: r["missing_rows"] for r in profiling.columns_with_missing(df).collect()}
    assert cols == {"date": 1, "found_funny": 1, "compensation": 1}
    assert profiling.rows_with_missing(df).first()[0] == 1


@pytest.mark.parametrize(
    "date, year",
    [("2016-05-03", 2016), ("2016/05/03", 2016), (" 2014-12-31", 2014), ("n/a", None), ("Posted 05-03", None),
     ("201", None), ("", None), (None, None), ("２０１６-01-01", None)],
)
def test_extract_year(spark, date, year):
    df = spark.createDataFrame([(date,)], "date string")
    assert df.select(extract_year("date")).first()[0] == year


def test_quality_report_is_consistent(spark):
    df = _reviews(
        spark,
        [dict(row_id=0), dict(row_id=1), dict(row_id=2, hours=None), dict(row_id=3, text=" ", hours=math.inf)],
    )
    rep = {(r["stage"], r["metric"], r["column"]): r["value"] for r in profiling.quality_report(spark, df).collect()}
    assert rep[("before", "rows", "*")] == 4 and rep[("after", "rows", "*")] == 2
    assert rep[("before", "rows_dropped", "*")] == 2
    assert rep[("before", "duplicate_rows", "*")] == 2
    assert rep[("before", "max", "hours")] == math.inf and rep[("after", "max", "hours")] == 1.0
    assert rep[("after", "count", "hours")] == 2
