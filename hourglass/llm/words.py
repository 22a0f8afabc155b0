"""Words and word n-grams of text columns as arrays of 64-bit hashes.

The functions take whole Arrow columns and work on their UTF-8 bytes, so the cost
per word is a few array operations.  Two texts agree on a run of hashes exactly
when they agree on the words, but for collisions of 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

# Bytes hashed together; a longer word is hashed alone.
SLAB = 1 << 20


_WHITE = np.ones(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of anything but ASCII white space.
NOT_WHITE_SPACE = _WHITE

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[0x80:] = True
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
LETTERS_AND_DIGITS = _ALNUM


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]  # A-Z hash as a-z
_UP = _powers(_BASE, SLAB)
_DOWN = _powers(pow(_BASE, -1, 2**64), SLAB)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _lowered(word: bytes) -> bytes:
    return word.lower()  # bytes.lower changes A-Z only


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, A-Z taken as a-z, and where each row's words begin.

    Row i has the words ``hashes[begins[i]:begins[i + 1]]``; a null has none.
    """
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = flat.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if len(flat) == 0 or rows[-1] == rows[0]:
        return np.zeros(0, np.uint64), np.zeros(len(flat) + 1, np.int64)
    data = np.frombuffer(values, dtype=np.uint8)[rows[0] : rows[-1]]
    rows = rows - rows[0]

    inside = word_bytes[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    row_starts = rows[:-1][rows[:-1] < rows[1:]]
    fresh[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[row_starts[1:] - 1] = inside[row_starts[1:] - 1]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1

    hashes = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLAB, side="right")))
        a, b = int(starts[i]), int(ends[j - 1])
        if b - a > SLAB:
            digest = hashlib.blake2b(_lowered(data[a:b].tobytes()), digest_size=8).digest()
            hashes[i] = np.frombuffer(digest, np.uint64)[0]
        else:
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data[a:b]] * _UP[: b - a], out=sums[1:])
            s, e = starts[i:j] - a, ends[i:j] - a
            hashes[i:j] = (sums[e] - sums[s]) * _DOWN[s] + (e - s).astype(np.uint64)
        i = j
    return mixed(hashes), np.searchsorted(starts, rows)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words; entry i covers the words i to i + n - 1."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + count]
    return mixed(out)
