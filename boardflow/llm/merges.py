"""Byte pair encoding (BPE) merges backed by a segment tree.

Each piece starts as one token per byte. Leaf `i` of its tree stores the rank of the pair starting at byte `i`,
and each internal node stores the minimum of its children. Values pack the rank into the high bits and the position
into the low bits, so the root identifies the leftmost pair of minimum rank. A merge updates three leaves: those of
the merged token, the removed token and the previous active token. A piece of n bytes therefore takes O(n log n),
even on highly repetitive input.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32
_LOW_32_MASK = (1 << 32) - 1
_LEAVES_PER_BATCH = 1 << 16
# Below this many pieces, a scalar loop is faster than vectorised operations.
_MIN_PIECES_PER_BATCH = 16


class BpeMerger:
    """Encodes text pieces as BPE tokens. A token's id is its rank, and every single byte is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self.pair_ranks), dtype=np.int64)
        self._ranks = np.array([*self.pair_ranks.values(), _NO_RANK])

    def ranks_of(self, pairs: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(pairs)]

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each piece. Pieces are batched by tree size."""
        strings = pieces.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        processed_rows = [np.empty(0, np.int64)]
        token_ids = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            indices = np.flatnonzero(widths == width)
            for rows in np.array_split(
                indices,
                min(len(indices) * width // _LEAVES_PER_BATCH + 1, len(indices)),
            ):
                padded = (
                    strings[rows].astype(f"S{width}").view(np.uint8).reshape(-1, width)
                )
                token_ids.append(_Forest(self, padded, lengths[rows]).merge_all())
                processed_rows.append(rows)
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.concatenate(processed_rows))
        )


class _Forest:
    """One segment tree per row of a byte matrix whose width is a power of two greater than all `lengths`.

    Positions index the flattened matrix, and positions without an active token have id -1. Node `n` of a tree is
    stored at the tree's offset plus `n`, and its children are `2n` and `2n + 1`.
    """

    def __init__(self, merger: BpeMerger, pieces: np.ndarray, lengths: np.ndarray):
        piece_count, width = pieces.shape
        self.merger, self.width = merger, width
        self.ids = np.where(
            np.arange(width) < lengths[:, None], merger.byte_ids[pieces], -1
        ).ravel()
        positions = np.arange(piece_count * width, dtype=np.int32)
        self.following = positions + 1
        self.preceding = positions - (positions % width > 0)

        trees = np.full((piece_count, 2 * width), _NO_PAIR)
        trees[:, width:][self.ids.reshape(piece_count, width) >= 0] = self._leaves(
            positions[self.ids >= 0]
        )
        while width := width // 2:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = trees.ravel()

    def merge_all(self) -> pa.ListArray:
        """Merge until no mergeable pairs remain, and return the token ids for each piece."""
        tree_offsets = np.arange(0, len(self.nodes), 2 * self.width)
        while (
            len(tree_offsets := tree_offsets[self.nodes[tree_offsets + 1] < _NO_PAIR])
            >= _MIN_PIECES_PER_BATCH
        ):
            self._merge_once_in_each(tree_offsets)
        for tree_offset in tree_offsets.tolist():
            self._finish(tree_offset)
        is_active = self.ids >= 0
        list_offsets = np.append(
            0, np.cumsum(is_active.reshape(-1, self.width).sum(axis=1))
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), self.ids[is_active].astype(np.int32)
        )

    def _leaves(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.merger.ranks_of(
                self.ids[positions] << 32 | self.ids[self.following[positions]]
            )
            << 32
            | positions
        )

    def _merge_once_in_each(self, tree_offsets: np.ndarray) -> None:
        ids = self.ids
        following = self.following
        preceding = self.preceding
        nodes = self.nodes
        roots = nodes[tree_offsets + 1]
        pos = roots & _LOW_32_MASK
        right, left = following[pos], preceding[pos]
        ids[pos], ids[right] = roots >> 32, -1
        following[pos] = following[right]
        preceding[following[pos]] = pos
        for changed_pos, values in (
            (right, _NO_PAIR),
            (left, self._leaves(left)),
            (pos, self._leaves(pos)),
        ):
            node = self.width + changed_pos % self.width
            for _ in range(self.width.bit_length()):
                indices = tree_offsets + node
                nodes[indices] = values
                node = node >> 1
                values = np.minimum(values, nodes[indices ^ 1])

    def _finish(self, tree_offset: int) -> None:
        """Apply all remaining merges for one tree. Updates stop propagating at the first unchanged node."""
        ids, following, preceding = map(
            memoryview, (self.ids, self.following, self.preceding)
        )
        tree = memoryview(self.nodes[tree_offset:])
        pair_ranks = self.merger.pair_ranks
        width = self.width
        while tree[1] < _NO_PAIR:
            pos = tree[1] & _LOW_32_MASK
            right = following[pos]
            ids[pos], ids[right] = tree[1] >> 32, -1
            following[pos] = following[right]
            preceding[following[pos]] = pos
            for changed_pos in (right, preceding[pos], pos):
                rank = pair_ranks.get(
                    ids[changed_pos] << 32 | ids[following[changed_pos]]
                )
                node = width + changed_pos % width
                value = _NO_PAIR if rank is None else rank << 32 | changed_pos
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
