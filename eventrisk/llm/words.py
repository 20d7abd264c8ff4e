"""Words and word windows of a text as 64-bit hashes, for use inside Spark tasks.

A word is a longest run of characters other than space and the controls
0x09 to 0x0D, which is exactly what ``bytes.split`` yields on UTF-8 text; likewise
``bytes.lower`` changes only A to Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, remembered for up to ``limit`` words so that memory stays bounded."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


_known = WordHashes()


def hashes_of(words: list[bytes]) -> np.ndarray:
    """The hash of each word; a worker keeps frequent words across its tasks."""
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of ``text`` as UTF-8; null text has none."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per window of ``n`` consecutive words; empty when there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for j in range(1, n):
        out *= _MULTIPLIER
        out += hashes[j : j + count]
    return out ^ (out >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
