"""Nearest neighbour search by inner product, using a block matrix join on int8 codes.

Each vector `x` is quantised as `scale * code + residual`. Multiplying the codes of two blocks
estimates all pairwise inner products, and Cauchy-Schwarz bounds each error using the residual
norms. Pairs whose upper bound is below the query's `k`-th largest lower bound are pruned. The few
remaining pairs are rescored in double precision, so quantisation does not reduce recall.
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

_MAX_QUANTIZED_VALUE = 127
_PRODUCTS_PER_BATCH = 2**18
# Widens the bounds enough to cover floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, breaking ties by smaller `vec_id`.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`. A query never matches its own id. Rows with a null id are ignored, as are vectors that
    are null, zero or contain a null or non-finite component. Duplicate ids are resolved by keeping
    the smallest vector. Shorter vectors are zero-padded.
    """
    valid_dfs = (
        filter_finite_vectors(df).where("exists(embedding, x -> x != 0)")
        for df in (queries, candidates)
    )
    method = SearchMethod(quantise, quantise, _search_tile, "double")
    return search_in_tiles(*valid_dfs, method, k, block_values)


def quantise(vectors: np.ndarray) -> Block:
    """Quantise to int8 codes and scales. Vector and residual norms are in units of each scale."""
    exact = vectors.astype(np.float64)
    max_abs = np.abs(exact).max(axis=1)
    scaled = exact / max_abs[:, None] * _MAX_QUANTIZED_VALUE
    codes = np.rint(scaled)
    norms = np.linalg.norm(scaled, axis=1)
    return {
        "vectors": vectors,
        "codes": codes.astype(np.int8),
        "scales": max_abs / _MAX_QUANTIZED_VALUE,
        "norms": norms,
        "residuals": np.linalg.norm(scaled - codes, axis=1)
        + _ROUNDING_TOLERANCE * norms,
    }


def score_bounds(
    queries: Block, candidates: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's lower and upper score bounds per candidate, in units of its scale."""
    # Use floats to get BLAS; they represent the integer sums of int8 products exactly.
    fits_float32 = candidates["codes"].shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
    codes = candidates["codes"].astype(np.float32 if fits_float32 else np.float64).T
    scales = candidates["scales"]
    norms = scales * candidates["norms"]
    residuals = scales * candidates["residuals"]
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(scales))
    for start in range(0, len(queries["codes"]), batch_size):
        batch = slice(start, start + batch_size)
        estimates = (queries["codes"][batch].astype(codes.dtype) @ codes) * scales
        for row, norm, residual in zip(
            estimates, queries["norms"][batch], queries["residuals"][batch]
        ):
            errors = (norm + residual) * residuals + residual * norms
            yield row - errors, row + errors


def _search_tile(
    queries: Block, candidates: Block, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bounds = score_bounds(queries, candidates)
    for query_id, query, (lower, upper) in zip(
        queries["ids"], queries["vectors"], bounds
    ):
        is_self_match = candidates["ids"] == query_id
        lower[is_self_match] = -np.inf
        threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
        shortlist = np.flatnonzero((upper >= threshold) & ~is_self_match)
        products = candidates["vectors"][shortlist] * query.astype(np.float64)
        # cumsum fixes the summation order, so identical vectors score the same in every block.
        yield shortlist, np.cumsum(products, axis=1)[:, -1]
