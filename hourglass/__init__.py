"""hourglass: Spark-native analytics for game-review tables.

The library ingests raw review files, cleans and profiles the review table,
turns review text into TF-IDF features and predicts hours played with Naive
Bayes, tree ensembles, stacked linear regression and ALS matrix factorisation.
Every step is a DataFrame or Spark ML job, so it runs the same on a laptop and on
a cluster.

Sub-packages:

* ``sources``   -- table readers, raw literal-line ingest, JSON-lines writers.
* ``functions`` -- column expressions (text folding, tokens, years, logs, seeded hashes).
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, profiling, splits,
  features, models, metrics).
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of ingest and scoring.

Modules ``config`` (shared folders, size limits, session sizing), ``storage``
(write-once published outputs) and ``schema`` hold what the packages share.
"""

__all__ = ["config", "schema"]
