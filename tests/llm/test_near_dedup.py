import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tidegate.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tidegate.llm.ragged import Ragged, mix64, generate_hash_seeds
from tidegate.llm.superminhash import NUM_SLOTS, compute_signatures
from tidegate.llm.words import distinct, hash_shingles, split_words


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_components(texts, size):
    sets, labels = [shingle_set(text, size) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def signature_without_early_exit(elements):
    signature = [2**64] * NUM_SLOTS
    for element in elements:
        permutation = list(range(NUM_SLOTS))
        for rank, random_bits in enumerate(
            mix64(generate_hash_seeds(NUM_SLOTS) + element).tolist()
        ):
            swap_index = rank + ((random_bits % 2**24 * (NUM_SLOTS - rank)) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            slot = permutation[rank]
            signature[slot] = min(signature[slot], rank << 40 | random_bits >> 24)
    return signature


@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x00\u00a0", max_size=40)),
    st.integers(1, 5),
)
def test_shingles_map_one_to_one_to_hashes(texts, size):
    hashed = distinct(
        hash_shingles(split_words(pa.array(texts, pa.string())).hashes, size)
    )
    expected = [shingle_set(text, size) for text in texts]
    assert hashed.lengths.tolist() == list(map(len, expected))
    assert len(set(hashed.values)) == len(set().union(*expected))


def test_early_exit_does_not_change_signatures():
    sets = Ragged.of_lengths(generate_hash_seeds(344), np.array([1, 3, 40, 300]))
    assert compute_signatures(sets).tolist() == [
        signature_without_early_exit(elements) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(generate_hash_seeds(400 * 100)).reshape(400, 100)
    left_signatures, right_signatures = (
        compute_signatures(Ragged.of_lengths(subset.ravel(), np.full(400, 75)))
        for subset in (elements[:, :75], elements[:, 25:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.75 * 0.5 * 0.5 / NUM_SLOTS


@pytest.mark.parametrize(("size", "block_rows"), [(2, 6), (5, 256)])
def test_groups_match_brute_force(spark, size, block_rows):
    rng, texts = random.Random(size), []
    for cluster in range(6):
        base = generate_words(cluster, 90)
        for _ in range(70 if cluster == 0 else 10):
            variant = list(base)
            for _ in range(rng.randint(0, 14 // size)):
                variant[rng.randrange(90)] = f"changed{rng.randrange(10**6)}"
            texts.append(" ".join(variant))
            # Edits accumulate in odd-numbered clusters, so their endpoints connect only transitively.
            base = variant if cluster % 2 else base
    rng.shuffle(texts)
    expected = brute_force_components(texts, size)
    assert 8 < len(set(expected)) < 80
    result = collect_by_id(
        near_duplicate_groups(
            create_documents_df(spark, texts), size, block_rows=block_rows
        )
    )
    assert [tuple(result[doc_id]) for doc_id in range(len(texts))] == [
        (
            doc_id,
            len(shingle_set(text, size)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[(5, "One"), (6, " oNE\t"), (7, "Één"), (8, "één"), (None, "one")],
        *[
            (9, "twice over"),
            (9, "twice over"),
            (10, long_text),
            (-11, f"{long_text} and more"),
        ],
        *[(12, "a b c d e"), (13, "a b c d e f"), (14, "g h i j"), (15, "g h i j k")],
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    groups = near_duplicate_groups(docs, shingle_words=2).collect()
    assert len(groups) == len(rows)
    assert {row.doc_id: row.component_id for row in groups if not row.kept} == {
        6: 5,
        10: -11,
        13: 12,
    }
    assert {row.doc_id for row in groups if row.n_shingles == 0} == {1, 2, 3, 4}
    deduplicated = drop_near_duplicates(docs, shingle_words=2)
    assert deduplicated.columns == docs.columns
    assert deduplicated.count() == len(rows) - 4
