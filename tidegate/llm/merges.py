"""Exact BPE merging: merge the lowest-ranked pair first, breaking ties by leftmost position."""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tidegate.llm.ragged import Ragged, concat_ranges

# Words up to this length are merged in a vectorized batch. That is quadratic in word length,
# so longer words are merged one at a time with a heap.
_SHORT_WORD_LENGTH = 48
_NO_RULE = 2**31 - 1
# Selects the token id bits of a packed cell. The all-ones value is the end-of-word sentinel.
_TOKEN_MASK = 2**32 - 1


class MergeRules:
    """BPE merge rules in rank order, each a `(left_id, right_id, merged_id)` tuple."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index((left_ids << 32) | right_ids)
        self._merged = merged_ids.copy()
        if not self._pairs.is_unique:
            raise ValueError("the tokenizer lists a merge twice")

    def apply(self, words: Ragged) -> Ragged:
        """Merge each word's byte-level token ids until no rule applies."""
        tokens = words.values.astype(np.int32)
        lengths = words.lengths
        for i in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            merged = self._merge_long(words[i].tolist())
            tokens[words.offsets[i] :][: len(merged)], lengths[i] = merged, len(merged)
        for word_idx, merged in self._merge_short(words):
            tokens[words.offsets[word_idx, None] + np.arange(merged.shape[1])] = merged
            lengths[word_idx] = merged.shape[1]
        return Ragged.of_lengths(tokens[concat_ranges(words.starts, lengths)], lengths)

    def _cells(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Pack each pair's merge rank into the high 32 bits and its left token id into the low 32."""
        ranks = self._pairs.get_indexer(((left_ids << 32) | right_ids).ravel()).reshape(
            left_ids.shape
        )
        return ((ranks & _NO_RULE) << 32) | left_ids

    def _merge_short(self, words: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their fully merged tokens, one row per word.

        Words of equal length form a matrix of `_cells`. Each merge shortens a word by one token,
        so it moves into the batch for the next shorter length.
        """
        lengths = words.lengths
        tokens = words.values.astype(np.int64)
        next_tokens = np.roll(tokens, -1)
        next_tokens[words.offsets[1:] - 1] = _TOKEN_MASK
        initial_cells = self._cells(tokens, next_tokens)
        max_length = int(lengths[lengths <= _SHORT_WORD_LENGTH].max(initial=1))
        active = np.empty(0, np.int64)
        cells = np.empty(0, np.int64)
        for length in range(max_length, 0, -1):
            new_idx = np.flatnonzero(lengths == length)
            new_cells = initial_cells[words.offsets[new_idx, None] + np.arange(length)]
            active = np.concatenate([active, new_idx])
            matrix = np.concatenate([cells, new_cells.ravel()]).reshape(-1, length)

            rows = np.arange(len(active))
            merge_cols = matrix.argmin(axis=1)
            ranks = matrix[rows, merge_cols] >> 32
            can_merge = ranks != _NO_RULE
            yield active[~can_merge], matrix[~can_merge] & _TOKEN_MASK

            keep_mask = np.repeat(can_merge, length)
            keep_mask[rows * length + merge_cols] = False
            active = active[can_merge]
            merge_cols = merge_cols[can_merge]
            cells = matrix.ravel()[keep_mask]
            merge_idx = rows[: len(active)] * (length - 1) + merge_cols
            merged = self._merged[ranks[can_merge]]
            right_ids = np.where(
                merge_cols < length - 2,
                cells.take(merge_idx + 1, mode="clip") & _TOKEN_MASK,
                _TOKEN_MASK,
            )
            cells[merge_idx] = self._cells(merged, right_ids)
            prev_idx = merge_idx[merge_cols > 0] - 1
            cells[prev_idx] = self._cells(
                cells[prev_idx] & _TOKEN_MASK, merged[merge_cols > 0]
            )

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        pair_ranks = self._rank_of_pair
        n_tokens = len(tokens)
        prev_idx = list(range(-1, n_tokens))
        next_idx = list(range(1, n_tokens + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or tokens[left] is None or next_idx[left] == n_tokens:
                return None
            return pair_ranks.get(tokens[left] << 32 | tokens[next_idx[left]])

        heap = sorted(
            (rank, i) for i in range(n_tokens) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            tokens[left], tokens[right] = int(self._merged[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for i in (prev_idx[left], left):
                if (rank := get_rank(i)) is not None:
                    heapq.heappush(heap, (rank, i))
        return [token for token in tokens if token is not None]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
