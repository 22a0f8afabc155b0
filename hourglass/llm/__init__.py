"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: near-duplicate detection, main text
of web pages, repeated passages, vector search, benchmark decontamination, token
counts, BPE encoding, web archives, toxicity scores, packed token files, alignment of two
tokenizers, whitening of embeddings and removal of repeated strings.
``hourglass.llm.jobs`` applies them to a folder of Parquet tables.

Executors import this package, so put it on their path (``--py-files`` or an
installed copy).  Intermediate tables go to the folder that ``spark.checkpoint.dir``
names, which all executors must share.
"""
