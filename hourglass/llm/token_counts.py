"""Token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks, whose tokens come with their places in the
text.  Where two neighbouring chunks both begin a token after white space, no token or
merge can reach across, so one encoding is cut there and continued by the other.  An
overlap without such a place is widened until it has one or the text ends.  Other texts
are encoded as wholes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm.tokenizer_words import SPACES, in_portions, word_encoder

#: Characters of a chunk, and of what it shares with the next one at first.
CHUNK = 1 << 15
OVERLAP = 1 << 8


def _token_starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    offsets = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
    return np.fromiter((first for first, _ in offsets), np.int64, len(offsets)) + begin


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, never encoding it as a whole unless it has no white space.

    Needs a vocabulary whose tokens neither hold nor cross white space.
    """
    total = begin = spliced = 0
    starts = _token_starts(tokenizer, text, 0, chunk + overlap)
    while begin + chunk + overlap < len(text):
        border, shared = begin + chunk, overlap
        following = _token_starts(tokenizer, text, border, border + chunk + overlap)
        while True:
            both = np.intersect1d(starts[starts > border], following)
            both = both[[text[p - 1] in SPACES for p in both.tolist()]] if len(both) else both
            if len(both) or border + shared >= len(text):
                break
            shared *= 2  # neither encoding is sure to be right yet: look further
            starts = _token_starts(tokenizer, text, begin, border + shared)
            following = _token_starts(tokenizer, text, border, border + max(chunk, shared) + overlap)
        if not len(both):
            return total + int(np.count_nonzero(starts >= spliced))
        total += int(np.count_nonzero((starts >= spliced) & (starts < both[0])))
        begin, spliced, starts = border, int(both[0]), following
        if shared > chunk:
            begin = spliced  # the next chunk reaches further than usual, so go on behind the splice
            starts = _token_starts(tokenizer, text, begin, begin + chunk + overlap)
    return total + int(np.count_nonzero(starts >= spliced))


def _counter(vocabulary: str, huge: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tokens = []
            for part in in_portions(list(map(len, texts))):
                whole = encoder.encode([text if len(text) < huge else "" for text in texts[part]])
                tokens += [
                    len(ids) // 4 if len(text) < huge else count_by_chunks(encoder.tokenizer, text)
                    for ids, text in zip(whole, texts[part])
                ]
            sizes = [len(text.encode()) for text in texts]
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    return count


def token_counts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", huge: int = 2 * CHUNK
) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every text: its UTF-8 bytes and its tokens.

    ``vocabulary`` is the JSON text of a ``tokenizers`` vocabulary that drops white
    space.  Texts of ``huge`` or more characters are encoded in overlapping chunks.
    No special tokens are added; their strings inside a text count as one token each.
    One row comes back per input row; a null text counts as the empty one.
    """
    if word_encoder(vocabulary).spaced:
        raise ValueError("the vocabulary keeps white space, so chunks can't be spliced behind it")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counts = rows.mapInArrow(_counter(vocabulary, huge), f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counts.withColumnRenamed("id", id_col)
