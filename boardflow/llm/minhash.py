"""b-bit MinHash (Li and König, 2010): sketch individual texts and cluster batches of a few hundred by similarity."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from boardflow.llm.shingles import hash_shingles, hash_words

SKETCH_COLUMNS = (
    "n_shingles long, set_key binary, bands array<long>, signature array<long>"
)

_SHINGLES_PER_BATCH = 1024
# A candidate is dropped only if its estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 6


class MinHash:
    """MinHash sketching and LSH banding for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`. Each band has
    `band_size` MinHash values, and the band count is chosen so that a pair exactly at the threshold shares no band
    with probability below `miss_rate`. The signature packs the lowest `bits` bits of each MinHash value.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bits: int = 2,
        band_size: int = 6,
        miss_rate: float = 1e-6,
    ):
        if shingle_words < 1 or not 0 < threshold < 1 or bits not in (1, 2, 4, 8):
            raise ValueError(
                "expected at least one word per shingle, a threshold inside (0, 1) and 1, 2, 4 or 8 bits"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        self.bits = bits
        band_count = math.ceil(
            math.log(miss_rate) / math.log1p(-(threshold**band_size))
        )
        self.size = band_count * band_size

        rng = np.random.default_rng(0)
        self._factors, self._offsets = (
            rng.integers(1 << 32, size=(2, self.size), dtype=np.uint32) | 1
        )
        self._band_factors = rng.integers(1 << 63, size=(band_count, band_size)) | 1
        self._chance = 0.5**bits
        match_probability = self._chance + (1 - self._chance) * threshold
        stddev = math.sqrt(match_probability * (1 - match_probability) / self.size) / (
            1 - self._chance
        )
        self.least_estimate = threshold - _ESTIMATE_MARGIN * stddev

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. A non-blank text shorter than one shingle yields one hash."""
        word_hashes = hash_words(text.lower().split())
        shingles = np.sort(
            hash_shingles(
                word_hashes, min(self.shingle_words, max(len(word_hashes), 1))
            )
        )
        return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def sketch(self, text: bytes) -> tuple:
        """Compute the `SKETCH_COLUMNS` values for a text. Blank text yields a count of 0 and nulls for the rest."""
        shingles = self.shingle_set(text)
        if not len(shingles):
            return 0, None, None, None
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.size, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = np.multiply.outer(
                hashes[start : start + _SHINGLES_PER_BATCH], self._factors
            )
            permuted += self._offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        bands = (min_hashes.reshape(self._band_factors.shape) * self._band_factors).sum(
            axis=1
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            bands,
            self._pack(min_hashes),
        )

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack each bit plane into 64-bit words. Higher bits are XORed in because a linear hash has weak low bits."""
        planes = np.zeros((self.bits, math.ceil(self.size / 64) * 64), np.uint8)
        planes[:, : self.size] = (min_hashes ^ (min_hashes >> 9)) >> np.arange(
            self.bits
        )[:, None] & 1
        return np.packbits(planes).view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each of the other signatures, correcting for random b-bit collisions."""
        planes = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(len(others), self.bits, len(signature) // self.bits)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return (1 - mismatches / self.size - self._chance) / (1 - self._chance)

    def merge_linked(self, texts: pa.Table) -> np.ndarray:
        """Merge the clusters of matching (label, bands, signature, text) rows and return each row's new `label`.

        A pair must share a band and pass the estimated similarity filter, and is then verified on its full shingle
        sets. Rows already in the same cluster are skipped, so a cluster of near duplicates costs one comparison per row.
        """
        labels = texts["label"].to_numpy().copy()
        bands, signatures = (_to_matrix(texts[name]) for name in ("bands", "signature"))
        shingle_sets = [self.shingle_set(text) for text in texts["text"].to_pylist()]
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(
            shingle_ids, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
        )
        in_row_set = np.zeros(len(unique_shingles), bool)
        numerator, denominator = self.threshold.as_integer_ratio()

        for row, row_set in enumerate(shingle_sets[:-1]):
            candidates = row + np.flatnonzero(labels[row:] != labels[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            candidates = candidates[
                self.estimate(signatures[row], signatures[candidates])
                >= self.least_estimate
            ]
            in_row_set[row_set] = True
            for candidate in candidates.tolist():
                if labels[candidate] != labels[row]:
                    n_shared = int(
                        np.count_nonzero(in_row_set[shingle_sets[candidate]])
                    )
                    if denominator * n_shared >= numerator * (
                        len(row_set) + len(shingle_sets[candidate]) - n_shared
                    ):
                        labels[labels == labels[candidate]] = labels[row]
            in_row_set[row_set] = False
        return labels


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )
