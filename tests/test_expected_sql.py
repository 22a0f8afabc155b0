"""Each deterministic job equals its expected-result SQL run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from hourglass.plans import review_jobs
from hourglass.plans.sql import available, expected_sql
from tests.compare import rows_equal, spark_rows, sql_rows

JOB_MODULES = [review_jobs]


def _job(name):
    from hourglass.plans import model_jobs, recommend_jobs, text_jobs

    for module in JOB_MODULES + [text_jobs, model_jobs, recommend_jobs]:
        if hasattr(module, name):
            return getattr(module, name)
    pytest.skip(f"no job named {name}")


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    actual = spark_rows(_job(name)(spark, data_dir))
    expected = sql_rows(data_dir, expected_sql(name))
    ok, why = rows_equal(actual, expected)
    assert ok, f"{name} at {scale}: {why}"
