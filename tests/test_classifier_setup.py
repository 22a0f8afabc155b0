"""What the comparison of classifiers keeps of the reviews."""

from __future__ import annotations

from hourglass.plans.model_jobs import MODEL_COLUMNS, classifier_setup
from hourglass.schema import REVIEW_SCHEMA


def test_only_columns_of_the_models_are_kept(spark, tmp_path):
    # Reviews made up for the test.
    values = {"username": "u", "product_id": "p", "early_access": False, "date": "2015-01-01", "page_order": 0, "page": 1}
    rows = [{"row_id": i, "text": f"fun game {i % 3}", "hours": float(i), **values} for i in range(20)]
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    setup = classifier_setup(spark, str(tmp_path))
    assert set(setup.rows.columns) == {*MODEL_COLUMNS, "hours_class"}
    assert setup.rows.count() == 17
