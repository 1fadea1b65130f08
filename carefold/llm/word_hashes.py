"""Hashes of word runs."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` of the hashed words, as non-negative int64."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * FACTOR + words[i : i + n]
    return ((out ^ (out >> np.uint64(29))) * FACTOR >> np.uint64(1)).astype(np.int64)
