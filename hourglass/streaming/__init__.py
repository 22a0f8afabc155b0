"""Structured Streaming jobs: raw-file ingest, per-file quality, request scoring and counts.

Each job reads a landing folder with ``readStream`` and runs with
``trigger(availableNow=True)`` from a checkpoint, so a stopped job resumes where
it left off.  Request jobs keep their state in Spark's state store (request-id
de-duplication, event-time windows) and write through the exactly-once file
sink; ingest jobs number lines across batches and write through idempotent
per-batch ``foreachBatch`` partitions.
"""
