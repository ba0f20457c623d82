"""Word shingle sets as arrays of 64-bit hashes, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (uint64) with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(words: list | np.ndarray) -> np.ndarray:
    """One stable 64-bit hash per word; equal on every machine and in every run."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return hash_array(column, categorize=False)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive word hashes (none if there are fewer)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    runs = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        runs = runs * _MULTIPLIER + hashes[offset:offset + count]
    return mixed(runs)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingles of ``width`` words of ``text``.

    Words are runs of anything but ASCII white space, compared with A-Z lower-cased.
    A text with fewer words than ``width`` is one shingle of all its words; null,
    empty and blank texts have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(windows(word_hashes(words), min(width, len(words))))
