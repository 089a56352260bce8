"""Compact windows: the min-hashes of all subsequences of a text, in far less than linear space.

Hash every token and build a Cartesian tree of the hashes: the minimum is the root, and the tokens
to its left and right form its subtrees. A node with the span `[left, right]` is the min-hash of
every subsequence within that span that contains the node. Only nodes spanning at least `length`
tokens matter for passages that long, and a text of `n` tokens has about `2n / length` of them.

From Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (SIGMOD 2023).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidegate.llm.ragged import Ragged

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Windows:
    """Cartesian tree nodes, from left to right. Positions index the flattened tokens of all texts.

    A window covers the passages that start between its offset in `firsts` and the next window's.
    """

    ranks: np.ndarray
    firsts: np.ndarray
    text_offsets: np.ndarray

    @cached_property
    def nodes(self) -> np.ndarray:
        """Position of each window's min-hash token."""
        return (self.ranks & _POSITION_MASK).view(np.int64)

    @cached_property
    def lefts(self) -> np.ndarray:
        """Start of each span: just after the previous smaller hash, which is an ancestor node."""
        prev_smaller = np.append(self.nodes, -1)[_previous_smaller_indices(self.ranks)]
        return np.maximum(prev_smaller + 1, self.text_offsets[self._texts])

    @cached_property
    def rights(self) -> np.ndarray:
        """Inclusive end of each span: just before the next smaller hash."""
        boundaries = np.append(self.nodes[::-1], self.text_offsets[-1])
        next_smaller = boundaries[_previous_smaller_indices(self.ranks[::-1])][::-1]
        return np.minimum(next_smaller, self.text_offsets[self._texts + 1]) - 1

    @property
    def _texts(self) -> np.ndarray:
        return np.searchsorted(self.text_offsets, self.nodes, "right") - 1


def compact_windows(hashes: Ragged, length: int) -> Windows:
    """Return the nodes of each text's Cartesian tree that span at least `length` tokens.

    Hashes are compared on their upper 32 bits, with ties broken by leftmost position. Trees are
    built bottom-up, in a number of vectorized passes that is independent of their depth.
    """
    ranks = (hashes.values & ~_POSITION_MASK) | np.arange(
        len(hashes.values), dtype=np.uint64
    )
    # A node spans `length` tokens if and only if it is the minimum of a sliding window of that size.
    minima = _sliding_minimum(ranks, length)
    n_passages = np.maximum(hashes.lengths - length + 1, 0)
    run_lengths = np.stack([n_passages, hashes.lengths - n_passages], axis=1).ravel()
    is_start = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)[
        : len(minima)
    ]
    is_start[1:] &= (minima[1:] != minima[:-1]) | ~is_start[:-1]
    starts = np.flatnonzero(is_start)
    return Windows(minima[starts], starts, hashes.offsets)


def join_intervals(trees: Sequence[Windows], length: int) -> np.ndarray:
    """Join the windows of multiple hash functions on their shared passages.

    Each result column represents a group of `length`-token passages with the same min-hash
    signature, and contains the corresponding node from each tree.
    """
    packed_starts = np.concatenate(
        [tree.firsts * len(trees) + i for i, tree in enumerate(trees)]
    )
    boundaries, tree_ids = np.divmod(np.sort(packed_starts, kind="stable"), len(trees))
    interval_indices = np.flatnonzero(
        np.diff(boundaries, append=boundaries[-1:] + length) > 0
    )
    return np.stack(
        [
            tree.nodes[np.cumsum(tree_ids == i)[interval_indices] - 1]
            for i, tree in enumerate(trees)
        ]
    )


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """For each of some different values, the position of the last lesser one before it, or -1."""
    sparse_table = [values]
    while (step := 2 ** (len(sparse_table) - 1)) < len(sparse_table[-1]):
        sparse_table.append(
            np.minimum(sparse_table[-1][:-step], sparse_table[-1][step:])
        )
    left_bounds = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        candidates = left_bounds - 2**level
        can_extend = (candidates >= 0) & (
            sparse_table[level][np.maximum(candidates, 0)] > values
        )
        left_bounds = np.where(can_extend, candidates, left_bounds)
    return left_bounds - 1
