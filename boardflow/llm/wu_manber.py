"""Word-level multi-pattern search (Wu and Manber, 1994), backed by flat arrays of about 30 bytes per word."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from xxhash import xxh32_intdigest

_SLOTS_PER_WORD = 8
_MIN_SLOTS = 1 << 18
_MAX_SHIFT = 255
_PATTERN_DTYPE = np.dtype(
    [("key", np.uint64), ("start", np.uint32), ("owner", np.uint32)]
)


class WuManber:
    """Matcher for all n-grams of `length` words in `texts`. Words must be separated by single spaces.

    The shift table maps the hash of a window's suffix block to how far the window can advance before that block
    could be part of a pattern. When the shift is zero, the same hash selects a bucket of patterns. Each bucket is
    sorted by full-pattern hash, so a common suffix costs only a binary search. Hashes only filter candidates:
    every match is verified byte by byte.
    """

    def __init__(self, texts: Sequence[bytes], length: int):
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.joined = b" ".join([*texts, b""])

        num_slots = max(_SLOTS_PER_WORD * self.joined.count(b" "), _MIN_SLOTS)
        self.shifts = bytearray([min(length - self.block + 1, _MAX_SHIFT)]) * num_slots
        for text in texts:
            for end, (block, _) in enumerate(
                _iter_ngrams(text, self.block), start=self.block
            ):
                slot = xxh32_intdigest(block) % num_slots
                self.shifts[slot] = min(self.shifts[slot], max(length - end, 0))

        patterns = np.fromiter(self._patterns(texts), _PATTERN_DTYPE)
        order = np.argsort(patterns["key"], kind="stable")
        self.keys, self.starts, self.owners = (
            patterns[field][order] for field in _PATTERN_DTYPE.names
        )

    def _patterns(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (key, byte offset in `joined`, text index) for each distinct pattern in each text."""
        offset = 0
        for text_index, text in enumerate(texts):
            for pattern, start in dict(_iter_ngrams(text, self.length)).items():
                suffix = b" ".join(pattern.rsplit(b" ", self.block)[-self.block :])
                yield _pattern_key(
                    xxh32_intdigest(suffix), pattern
                ), offset + start, text_index
            offset += len(text) + 1

    def search(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (start word index, text index) for every match, left to right, once per text containing the pattern."""
        shifts = self.shifts
        keys = memoryview(self.keys)
        end = self.length
        while end <= len(words):
            suffix_hash = xxh32_intdigest(b" ".join(words[end - self.block : end]))
            shift = shifts[suffix_hash % len(shifts)]
            if not shift:
                window = b" ".join(words[end - self.length : end])
                key = _pattern_key(suffix_hash, window)
                for pattern_index in range(
                    bisect_left(keys, key), bisect_right(keys, key)
                ):
                    if self.joined.startswith(
                        window + b" ", self.starts[pattern_index]
                    ):
                        yield end - self.length, int(self.owners[pattern_index])
            end += shift or 1


def _pattern_key(suffix_hash: int, pattern: bytes) -> int:
    return suffix_hash << 32 | xxh32_intdigest(pattern)


def _iter_ngrams(text: bytes, n: int) -> Iterator[tuple[bytes, int]]:
    """Iterate over the word n-grams of `text` as (n-gram, byte offset) pairs."""
    offsets = [0, *accumulate(len(word) + 1 for word in text.split())]
    return ((text[start : end - 1], start) for start, end in zip(offsets, offsets[n:]))
