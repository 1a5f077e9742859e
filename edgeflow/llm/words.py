"""Words and word hashes of many texts at once, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Odd multiplier of the polynomial (Rabin-Karp) hashes, taken modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
# Words hashed at a time; bounds the Python objects alive in a task.
WORDS_AT_ONCE = 200_000


def slices(batches: Iterator[pa.RecordBatch], text: int, max_chars: int) -> Iterator[list[tuple]]:
    """The rows of Arrow batches as lists whose texts (column ``text``) hold about ``max_chars`` characters."""
    rows: list[tuple] = []
    chars = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            rows.append(row)
            chars += len(row[text] or "")
            if chars >= max_chars:
                yield rows
                rows, chars = [], 0
    if rows:
        yield rows


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the 64-bit hashes of all their words in order."""
    counts = np.zeros(len(texts), np.int64)
    hashes: list[np.ndarray] = []
    words: list[bytes] = []
    for i, text in enumerate(texts):
        own = split_words(text, lower)
        counts[i] = len(own)
        words += own
        if len(words) >= WORDS_AT_ONCE:
            hashes.append(_hashed(words))
            words = []
    hashes.append(_hashed(words))
    return counts, np.concatenate(hashes)


def _hashed(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    held = np.empty(len(words), dtype=object)
    held[:] = words
    return pd.util.hash_array(held)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive entries of ``words``."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    acc = np.full(n, width, np.uint64)
    for k in range(width):
        acc *= BASE
        acc += words[k : k + n]
    return acc
