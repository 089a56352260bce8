import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.support import table, with_conflicting_columns
from tidegate.llm.max_score import Shard, build_shard, quantize_vectors, top_k_search
from tidegate.llm.nearest_neighbours import nearest_neighbours, quantise, score_bounds

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]


def make_edge_case_vectors():
    """Return vectors by ID: widely varying magnitudes, duplicates, short vectors and a zero vector."""
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(150, 12)) * 10.0 ** rng.integers(-2, 2, (150, 1))
    ).tolist()
    return dict(
        enumerate([*vectors, *[vectors[0]] * 40, [0.0] * 12, [3.0], [-2.0, 5.0], []])
    )


def create_vectors_df(spark, vectors):
    rows = [*vectors.items(), (0, vectors[0]), (None, [9.0] * 12)]
    rows += [(1000 + 5 * i, vector) for i, vector in enumerate(INVALID_VECTORS)]
    return with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))


def brute_force_top_k(vectors, k):
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        hits = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(hits[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(-score, rel=1e-12)


def test_quantisation_bounds_hold_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    queries = quantise(vectors[:50])
    candidates = quantise(vectors)
    exact_scores = vectors[:50] @ vectors.T / queries["scales"][:, None]
    for scores, (lower, upper) in zip(
        exact_scores, score_bounds(queries, candidates), strict=True
    ):
        assert (lower <= scores).all() and (scores <= upper).all()
        assert np.count_nonzero(upper >= np.sort(lower)[-20]) < 100


def test_nearest_neighbours_match_brute_force(spark):
    vectors = make_edge_case_vectors()
    df = create_vectors_df(spark, vectors)
    result = nearest_neighbours(df.where("vec_id % 5 = 0"), df, k=7, block_values=300)
    nonzero_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if any(vector)
    }
    assert sorted(map(tuple, result.collect())) == list(
        brute_force_top_k(nonzero_vectors, 7)
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.just(6)),
        elements=st.integers(-130, 130),
    ),
    st.integers(1, 6),
)
def test_shard_search_returns_top_k_rows(vectors, k):
    rows, scores = Shard(build_shard(vectors)).search(
        vectors[0], k, np.arange(len(vectors)) > 0
    )
    expected = sorted(
        (-score, row) for row, score in enumerate(vectors @ vectors[0]) if row
    )
    assert sorted(zip(-scores, rows))[:k] == expected[:k]


def test_raises_on_int64_score_overflow():
    vectors = np.full((3, 2), 2**40)
    with pytest.raises(OverflowError):
        Shard(build_shard(vectors)).search(vectors[0], 1, np.ones(3, bool))


def test_top_k_search_matches_brute_force(spark):
    vectors = make_edge_case_vectors()
    df = quantize_vectors(create_vectors_df(spark, vectors))
    result = top_k_search(df.where("vec_id % 5 = 0"), df, k=5, block_values=300)
    quantized = {
        vec_id: [256 * x // 1 for x in vector] for vec_id, vector in vectors.items()
    }
    assert sorted(map(tuple, result.collect())) == list(brute_force_top_k(quantized, 5))


@pytest.mark.parametrize("search", [nearest_neighbours, top_k_search])
def test_handles_small_and_empty_tables(spark, search):
    df = quantize_vectors(
        table(spark, [(1, [1.0]), (2, [-1.0])], VECTORS_SCHEMA), scale=1
    )
    assert sorted(search(df, df).collect()) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert search(df.limit(0), df.limit(0)).collect() == []
