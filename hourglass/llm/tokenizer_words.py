"""Exact encodings of whole texts, put together from the encodings of their words.

Tokens of the supported vocabularies never cross the beginning of a run of white space,
so a text's encoding is that of its words in a row.  Each distinct word is cut and
encoded once, by the parts of the ``tokenizers`` library, and looked up afterwards.

Tasks get a vocabulary as the text of its JSON file.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable

from tokenizers import Tokenizer

#: White space as the library's patterns know it; ``str.split`` also takes the controls below.
SPACES = "\t\n\v\f\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
_CONTROLS = "\x1c\x1d\x1e\x1f"
_INNER_SPACES = [c + " " for c in SPACES]
_SPLIT = re.compile(f"[{SPACES}]+")
_SPACED_WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


def _latin(*kinds: str) -> str:
    """The characters up to U+00FF of the given general categories, for use in a pattern's set."""
    return "".join(re.escape(chr(c)) for c in range(256) if unicodedata.category(chr(c))[0] in kinds)


# What the split patterns of the two kinds of vocabulary come to for text in Latin-1.
_L, _N, _S = _latin("L"), _latin("N"), "\\t-\\r \x85\xa0"
_LATIN_BARE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_L}]+|[{_N}]|[^{_S}{_L}{_N}]+")
_LATIN_SPACED = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Known(dict):
    """Encodings by text, found when they are first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = self.encode(text)
        return ids


class WordEncoder:
    """Encodes texts as the library does without adding special tokens.

    Two kinds of vocabulary are supported: byte-level BPE whose words carry their
    leading white space, and BPE with word ends over lowered text without white space.
    Latin-1 texts are cut into pieces, which merges never leave, by one pattern; other
    texts into words, which the library cuts into pieces.
    """

    #: Words that a process remembers; it forgets them all when there are more.
    remembered = 600_000

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(vocabulary)
        normal, split = settings["normalizer"], settings["pre_tokenizer"]
        self.spaced = normal is None and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if not self.spaced and [s["type"] for s in (normal or {}).get("normalizers", [])] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("vocabularies of this kind are not supported")
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in settings["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._symbols = str.maketrans(byte_symbols())
        self.pieces = _Known(lambda piece: self.encode_piece(self.symbols(piece)))
        self.words = _Known(lambda word: b"".join(map(self.encode_piece, self.cut(word))))

    def symbols(self, piece: str) -> str:
        """A piece's bytes, written as the vocabulary writes them."""
        return piece.encode().decode("latin-1").translate(self._symbols)

    def cut(self, word: str) -> list[str]:
        """The pieces of a word, in the vocabulary's symbols."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def encode_piece(self, symbols: str) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def split(self, text: str) -> tuple[_Known, list[str]]:
        """The parts of a text without special tokens, and where their encodings are known."""
        if _is_latin(text):
            return self.pieces, _LATIN_SPACED.findall(text) if self.spaced else _LATIN_BARE.findall(text.lower())
        if not self.spaced:
            return self.words, _SPLIT.split(text) if any(c in text for c in _CONTROLS) else text.split()
        if any(pair in text for pair in _INNER_SPACES):
            return self.words, _SPACED_WORD.findall(text)
        first, *rest = text.split(" ")
        return self.words, [first, *map(" ".__add__, rest)]

    def learn(self, parts: list[tuple[_Known, list[str]]]) -> None:
        """Called with all parts of some texts before they are looked up."""

    def forget(self) -> None:
        """Frees the known encodings; a worker process outlives its task."""
        self.pieces.clear()
        self.words.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            sections = self._special.split(text) if any(t in text for t in self.special) else [text]
            split.append([self.special.get(section) or self.split(section) for section in sections])
        self.learn([part for parts in split for part in parts if type(part) is tuple])
        ids = [
            b"".join([part if type(part) is bytes else b"".join(map(part[0].__getitem__, part[1])) for part in parts])
            for parts in split
        ]
        if len(self.pieces) + len(self.words) > self.remembered:
            self.forget()
        return ids


@functools.lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per process and vocabulary."""
    return WordEncoder(vocabulary)


def in_portions(lengths: list[int], characters: int = 2_000_000):
    """Slices of texts of these lengths that hold about so many characters, or a single longer text."""
    first = size = 0
    for i, length in enumerate(lengths):
        if size and size + length > characters:
            yield slice(first, i)
            first, size = i, 0
        size += length
    if first < len(lengths):
        yield slice(first, len(lengths))
