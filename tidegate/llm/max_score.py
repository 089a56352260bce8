"""Exact top-k search using MaxScore (Turtle and Flood, "Query evaluation", 1995).

Each dimension of an integer vector is a term, and each block of candidates is a shard with its own
inverted index. Query terms are sorted by the upper bound on their score contribution. Trailing
terms whose bounds sum to less than the current `k`-th best score are non-essential: no vector can
reach the top k on those terms alone. Only the essential terms' posting lists are traversed, and
the remaining terms are looked up for a vector only while it can still reach the threshold.

Weights may be negative, so a term's bound is the larger contribution of its minimum and maximum
weights, floored at zero.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidegate.llm.tiled_search import (
    BLOCK_VALUES,
    Block,
    SearchMethod,
    filter_finite_vectors,
    search_in_tiles,
)

# Number of terms whose highest-scoring postings seed the initial threshold.
_SEED_TERMS = 8


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component `x` to `floor(scale * x)`, dropping non-finite vectors."""
    quantized = f"transform(embedding, x -> floor({scale} * double(x)))"
    return filter_finite_vectors(vectors).selectExpr(
        "vec_id", f"{quantized} AS embedding"
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find each query's top `k` candidates by inner product, breaking ties by smaller `vec_id`.

    Both inputs have `vec_id` and an integer `embedding`. Returns `query_id`, a 1-based `rank`,
    `vec_id` and `score`. Self-matches by id are excluded. Rows with a null id, a null vector or a
    null component are ignored; zero and empty vectors score 0. Duplicate ids keep only their
    smallest vector. Shorter vectors are zero-padded. Raises an error if the weights could overflow
    a 64-bit score.
    """
    method = SearchMethod(
        lambda vectors: {"vectors": vectors}, build_shard, _search_tile, "long"
    )
    inputs = (filter_finite_vectors(df) for df in (queries, candidates))
    return search_in_tiles(*inputs, method, k, block_values)


def build_shard(vectors: np.ndarray) -> Block:
    """Build posting lists sorted by ascending weight, plus a term-by-row weight lookup table."""
    max_abs = max(int(vectors.max()), -int(vectors.min()), 1)
    by_term = np.ascontiguousarray(
        vectors.T, np.min_scalar_type(max(-max_abs - 1, -(2**63)))
    )
    rows = np.argsort(by_term, axis=1, kind="stable")
    weights = np.take_along_axis(by_term, rows, axis=1)
    is_nonzero = weights != 0
    return {
        "offsets": np.concatenate([[0], np.cumsum(is_nonzero.sum(axis=1))]),
        "rows": rows[is_nonzero].astype(np.min_scalar_type(len(vectors))),
        "weights": weights[is_nonzero],
        "by_term": by_term,
    }


class Shard:
    """A searchable inverted index over a block produced by `build_shard`."""

    def __init__(self, block: Block) -> None:
        split_points = block["offsets"][1:-1]
        self._rows = np.split(block["rows"].astype(np.intp), split_points)
        self._weights = np.split(block["weights"].astype(np.int64), split_points)
        self._by_term = block["by_term"]
        self._highest = self._by_term.max(axis=1, initial=0).astype(np.int64)
        self._lowest = self._by_term.min(axis=1, initial=0).astype(np.int64)
        self._peaks = np.maximum(self._highest, -self._lowest.astype(np.float64))

    def search(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores for a superset of the top `k` `allowed` rows, including ties."""
        if np.abs(query.astype(np.float64)) @ self._peaks >= 2**62:
            raise OverflowError("the weights are too large for 64-bit scores")
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms], kind="stable")]
        # `suffix_bounds[i]` is an upper bound on the total contribution of `terms[i:]`.
        suffix_bounds = np.append(np.cumsum(upper_bounds[terms][::-1])[::-1], 0)
        threshold = self._kth_best(query, self._strongest(query, terms, k) & allowed, k)
        n_essential = np.count_nonzero(suffix_bounds[:-1] >= threshold)

        scores = np.zeros(len(allowed), np.int64)
        for term in terms[:n_essential]:
            np.add.at(scores, self._rows[term], query[term] * self._weights[term])
        if len(scores) > k:
            top_mask = np.zeros(len(scores), bool)
            top_mask[np.argpartition(scores, -k - 1)[-k - 1 :]] = True
            threshold = max(threshold, self._kth_best(query, top_mask & allowed, k))

        # Rows in no essential posting list score 0 so far, and pass only a low enough threshold.
        rows = np.flatnonzero(
            (scores + suffix_bounds[n_essential] >= threshold) & allowed
        )
        scores = scores[rows]
        for term, remaining_bound in zip(
            terms[n_essential:], suffix_bounds[n_essential + 1 :]
        ):
            if not len(rows):
                break
            scores += query[term] * self._by_term[term, rows].astype(np.int64)
            competitive = np.flatnonzero(scores + remaining_bound >= threshold)
            rows = rows[competitive]
            scores = scores[competitive]
        return rows, scores

    def _strongest(self, query: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
        """Return a mask of the rows with the largest contributions from each seed term."""
        mask = np.zeros(self._by_term.shape[1], bool)
        for term in terms[:_SEED_TERMS]:
            rows = self._rows[term]
            mask[rows[-2 * k :] if query[term] > 0 else rows[: 2 * k]] = True
        return mask

    def _kth_best(self, query: np.ndarray, mask: np.ndarray, k: int) -> int:
        """Return the `k`-th best score of the rows in `mask`, or the int64 minimum if too few."""
        scores = query @ self._by_term[:, np.flatnonzero(mask)]
        return (
            np.partition(scores, -k)[-k] if len(scores) >= k else np.iinfo(np.int64).min
        )


def _search_tile(
    queries: Block, candidates: Block, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shard = Shard(candidates)
    for query_id, query in zip(queries["ids"], queries["vectors"].astype(np.int64)):
        yield shard.search(query, k, candidates["ids"] != query_id)
