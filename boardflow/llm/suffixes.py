"""A sparse suffix array for finding repeated byte windows: suffix selection, and per-bucket sorting and comparison.

Each window of a text is anchored at its minimizer, the short fixed-length substring with the smallest hash. Equal
windows are anchored at the same offset, and adjacent windows usually share an anchor, so only the suffixes that
start at anchors need sorting. The minimizer is the prefix (`lead`) of such a suffix. Each suffix stores the bytes
of all its windows in two strings that overlap in that prefix:

    text     ....the window [lead] continues....
    ahead                   [lead] continues....
    behind   ....the window [lead]                 (stored in reverse)

Two windows are equal if and only if both strings match up to the window's bounds. Equality is always checked on
the bytes, never on hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# `start` and `end` delimit a confirmed repeat. `ahead` and `behind` hold the windows pending comparison.
SUFFIX_COLUMNS = "anchor long, start long, end long, ahead binary, behind binary"

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = (1 << 24) - 1
_ODD_MULTIPLIERS = np.random.default_rng(0).integers(1 << 63, size=24) | 3
_TOKEN_BYTES = 8


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `size` bytes over text."""

    size: int

    def __post_init__(self) -> None:
        if not 1 <= self.size <= _WINDOWS_PER_BATCH:
            raise ValueError(
                f"a window has 1 to {_WINDOWS_PER_BATCH} bytes, not {self.size}"
            )

    @property
    def lead(self) -> int:
        """The prefix length: the largest power of two up to a quarter of the window size."""
        return 1 << max((self.size // 4).bit_length() - 1, 0)

    @property
    def offsets(self) -> int:
        """The number of possible anchor offsets in a window."""
        return self.size - self.lead + 1

    def leads(self, text: bytes) -> tuple[np.ndarray]:
        """Return the text's prefix hashes. Those repeated within the text appear at least twice, the others once."""
        hash_arrays = [np.empty(0, np.int64)]
        for _, hashes, _, _ in self._anchors(text):
            distinct, counts = np.unique(hashes, return_counts=True)
            hash_arrays += [distinct, distinct[counts > 1]]
        return (np.concatenate(hash_arrays),)

    def suffixes(self, text: bytes, prefix_hashes: list[int]) -> tuple[list[tuple]]:
        """Return `SUFFIX_COLUMNS` rows for the anchors with the given prefix hashes.

        Duplicate suffixes within the text are resolved locally and emitted once, which keeps the output small for
        periodic text.
        """
        candidate_hashes = set(prefix_hashes)
        prefix_length = self.lead
        first_seen, first_spans, spans = {}, set(), []
        for columns in self._anchors(text):
            for anchor, prefix_hash, start, end in zip(
                *(column.tolist() for column in columns)
            ):
                if prefix_hash not in candidate_hashes:
                    continue
                strings = text[anchor:end], text[start : anchor + prefix_length][::-1]
                first = first_seen.setdefault(strings, (anchor, start, end))
                if first != (anchor, start, end):
                    first_spans.add(first[1:])
                    spans.append(
                        (
                            (
                                spans.pop()[0]
                                if spans and spans[-1][1] >= start
                                else start
                            ),
                            end,
                        )
                    )
        resolved = [(None, *span, None, None) for span in (*first_spans, *spans)]
        return (
            resolved
            + [
                (anchor, None, None, *strings)
                for strings, (anchor, _, _) in first_seen.items()
            ],
        )

    def _anchors(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of anchor positions, their prefix hashes, and the start and end offsets of their windows."""
        for base in range(0, len(text) - self.size + 1, _WINDOWS_PER_BATCH):
            data = np.frombuffer(
                text[base : base + _WINDOWS_PER_BATCH + self.size - 1], np.uint8
            )
            hashes = data * _ODD_MULTIPLIERS[-1]
            for level in range(self.lead.bit_length() - 1):
                hashes = (
                    hashes[: -(1 << level)] * _ODD_MULTIPLIERS[level]
                    + hashes[1 << level :]
                )
            packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes))
            minimizers = _sliding_minimum(packed_keys, self.offsets)
            bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                ]
            )
            anchors = minimizers[bounds[:-1]] & _POSITION_MASK
            yield base + anchors, hashes[anchors], base + bounds[:-1], base + bounds[
                1:
            ] + self.size - 1

    def compare(self, bucket: pa.Table, range_key: str | None) -> pa.Table:
        """Find the repeated windows in a bucket, and emit as pending those that may have a match in another bucket.

        Buckets are range-partitioned on `range_key`, so a window can occur in another bucket only if it matches this
        bucket's first or last suffix on that column. One copy of each such window is emitted for the next pass.
        """
        sides = {
            name: SortedStrings(bucket[name].to_pylist(), self.size)
            for name in ("ahead", "behind")
        }
        ahead, behind = sides.values()
        repeated = _OffsetRanges(len(bucket))
        pending = _OffsetRanges(len(bucket))
        for offset in range(self.offsets):
            depths = {"ahead": self.size - offset, "behind": self.lead + offset}
            rows = np.flatnonzero(
                (ahead.lengths >= depths["ahead"])
                & (behind.lengths >= depths["behind"])
            )
            groups = {name: side.runs(depths[name]) for name, side in sides.items()}
            keys = (
                groups["ahead"][ahead.places[rows]] * len(bucket)
                + groups["behind"][behind.places[rows]]
            )
            _, first_idx, inverse, counts = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            repeated.add(rows[counts[inverse] > 1], offset)
            if range_key:
                group = groups[range_key][sides[range_key].places[rows[first_idx]]]
                pending.add(
                    rows[first_idx][
                        (group == groups[range_key][0])
                        | (group == groups[range_key][-1])
                    ],
                    offset,
                )

        pending_ahead = [None] * len(bucket)
        pending_behind = [None] * len(bucket)
        for row in np.flatnonzero(pending.any):
            pending_ahead[row] = ahead.strings[row][: self.size - pending.least[row]]
            pending_behind[row] = behind.strings[row][: self.lead + pending.most[row]]
        # All windows of a suffix contain its prefix, so the repeated ones form one contiguous span.
        anchors = bucket["anchor"].to_numpy()
        result = {
            "row_key": bucket["row_key"],
            "anchor": anchors,
            "start": pa.array(anchors - repeated.most, mask=~repeated.any),
            "end": pa.array(anchors - repeated.least + self.size, mask=~repeated.any),
            "ahead": pa.array(pending_ahead, pa.binary()),
            "behind": pa.array(pending_behind, pa.binary()),
        }
        return pa.table(result).filter(repeated.any | pending.any)


class _OffsetRanges:
    """The minimum and maximum offset recorded for each suffix. Offsets must be added in ascending order."""

    def __init__(self, count: int):
        self.any = np.zeros(count, bool)
        self.least, self.most = np.zeros((2, count), np.int64)

    def add(self, rows: np.ndarray, offset: int) -> None:
        self.least[rows[~self.any[rows]]] = offset
        self.most[rows] = offset
        self.any[rows] = True


class SortedStrings:
    """The sort rank of each string (`places`) and the longest common prefix (LCP) array of the sorted strings."""

    def __init__(self, strings: list[bytes], max_length: int):
        self.strings = strings
        self.lengths = np.fromiter(map(len, strings), np.int32, len(strings))
        width = (max_length // _TOKEN_BYTES + 1) * _TOKEN_BYTES
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        order = multikey_quicksort(padded.view(f">u{_TOKEN_BYTES}"))
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        padded = padded[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        self._common = np.append(width, mismatches.argmax(axis=1))

    def runs(self, depth: int) -> np.ndarray:
        """Return a group id for each sort rank, grouping strings that share their first `depth` bytes."""
        return np.cumsum(self._common < depth)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a token matrix (Bentley and Sedgewick, 1997).

    Each range of rows is three-way partitioned on a pivot token, and only the equal partition advances to the next
    token. All unsorted ranges are partitioned in the same iteration. A range is identified by its start position.
    """
    count, width = tokens.shape
    rows = np.random.default_rng(0).permutation(count)
    ranks, starts, depths = np.zeros((3, count), np.int64)
    pivots = np.empty(count, np.uint64)
    while len(rows):
        token = tokens[rows, depths].astype(np.uint64)
        pivots[starts] = token
        less, equal = token < pivots[starts], token == pivots[starts]
        n_less, n_equal = (
            np.bincount(starts[mask], minlength=count)[starts] for mask in (less, equal)
        )
        starts = starts + n_less * ~less + n_equal * ~(less | equal)
        depths = depths + equal
        ranks[rows] = starts
        unsorted = (np.bincount(starts)[starts] > 1) & (depths < width)
        rows, starts, depths = rows[unsorted], starts[unsorted], depths[unsorted]
    return np.argsort(ranks)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
