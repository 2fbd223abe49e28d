"""Text normalisation and hashing shared by the corpus operators.

A *word* is a maximal run of characters other than the six ASCII white-space
characters; letters A-Z count as a-z, and nothing else is folded. The column
forms run inside Spark's generated code, the Python forms on Arrow batches.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_FOLD = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased; NULL becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.filter(F.split(lower_ascii(text), WHITE_SPACE), lambda w: w != "")


def folded_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of ``text`` with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers whose output bits all look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in ``text``.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    tokens = folded_bytes(text).split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(size, len(tokens))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + h[i:i + len(out)])
    return np.unique(out)
