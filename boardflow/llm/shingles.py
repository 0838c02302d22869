"""64-bit hashing of words and shingles (word n-grams)."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per shingle of `size` consecutive words, in text order."""
    count = max(len(word_hashes) - size + 1, 0)
    shingles = word_hashes[:count]
    for offset in range(1, size):
        shingles = shingles * _ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return shingles
