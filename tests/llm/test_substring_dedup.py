import random
from itertools import accumulate, combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tidegate.llm.compact_windows import compact_windows, join_intervals
from tidegate.llm.documents import apply_edits
from tidegate.llm.ragged import Ragged
from tidegate.llm.substring_dedup import PassageRule, dedup_substrings

HASH_LISTS = st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4)


def to_ragged_hashes(hash_lists):
    values = np.array([value << 32 for row in hash_lists for value in row], np.uint64)
    return Ragged.of_lengths(values, np.array([len(row) for row in hash_lists], int))


def cartesian_tree(values, left, right, min_length):
    if right - left + 1 >= min_length:
        root = min(range(left, right + 1), key=values.__getitem__)
        yield from cartesian_tree(values, left, root - 1, min_length)
        yield left, root, right
        yield from cartesian_tree(values, root + 1, right, min_length)


def find_duplicate_words(texts, key_fn):
    """Return each text's word indices in 12-grams that match an earlier text by `key_fn`."""
    seen, duplicates = set(), []
    for words in texts:
        keys = [key_fn(words[i : i + 12]) for i in range(len(words) - 11)]
        duplicates.append(
            {i + j for i, key in enumerate(keys) if key in seen for j in range(12)}
        )
        seen.update(keys)
    return duplicates


@given(HASH_LISTS, st.integers(1, 9))
def test_compact_windows_match_cartesian_tree_nodes_of_min_length(hash_lists, length):
    hashes = to_ragged_hashes(hash_lists)
    windows = compact_windows(hashes, length)
    assert list(zip(windows.lefts, windows.nodes, windows.rights)) == [
        window
        for doc_start, doc_end in zip(hashes.offsets, hashes.offsets[1:])
        for window in cartesian_tree(hashes.values, doc_start, doc_end - 1, length)
    ]


@given(HASH_LISTS, st.integers(1, 9))
def test_join_intervals_returns_min_hashes_of_every_passage(hash_lists, length):
    hash_arrays = to_ragged_hashes(hash_lists), to_ragged_hashes(
        [[value * 5 % 13 for value in row] for row in hash_lists]
    )
    joined = join_intervals(
        [compact_windows(hashes, length) for hashes in hash_arrays], length
    )
    assert set(map(tuple, joined.T)) == {
        tuple(
            start + hashes.values[start : start + length].argmin()
            for hashes in hash_arrays
        )
        for doc_start, doc_end in zip(
            hash_arrays[0].offsets, hash_arrays[0].offsets[1:]
        )
        for start in range(doc_start, doc_end - length + 1)
    }


def test_exact_dedup_matches_brute_force(spark):
    """Use random slices of a few passages, so the first document with a key often isn't a match."""
    rng = random.Random(0)
    passages = [generate_words(f"passage {seed}", 40) for seed in range(3)]
    passages += [
        rng.choices(["la", "di"], [5, 1], k=40),
        ["la"] * 20 + ["di", "da"] * 10,
    ]
    texts = []
    for seed in range(150):
        words = generate_words(seed, rng.randint(0, 15))
        for _ in range(2):
            start = rng.randrange(25)
            words += rng.choice(passages)[start : start + rng.randint(6, 18)]
            words += generate_words(rng.random(), rng.randint(0, 3))
        texts.append(words)
    rule = PassageRule(min_words=12, shingle_words=3, min_percent=100, bands=1)
    result = collect_by_id(
        dedup_substrings(create_documents_df(spark, map(" ".join, texts)), rule)
    )
    # Only repetitive passages can share a shingle set without being identical.
    exact_matches = find_duplicate_words(texts, tuple)
    shingle_matches = find_duplicate_words(
        texts, lambda ngram: frozenset(zip(ngram, ngram[1:], ngram[2:]))
    )
    assert sum(map(len, exact_matches)) > 1000
    for doc_id, words in enumerate(texts):
        word_offsets = enumerate(
            accumulate((len(word) + 1 for word in words), initial=0)
        )
        removed = {
            i
            for i, offset in word_offsets
            for span in result[doc_id].spans
            if offset in range(*span)
        }
        assert exact_matches[doc_id] <= removed <= shingle_matches[doc_id]
        assert result[doc_id].text.split() == [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_removes_near_duplicates_and_keeps_short_matches(spark):
    texts = []
    for seed in range(20):
        passage = generate_words(f"passage {seed}", 110, "ba")
        altered = [*passage[:55], "altered", *passage[56:]]
        texts += [
            " ".join([generate_text(f"first {seed}", 30), *passage]),
            " ".join(["Own start.", *altered, "Own end."]),
            " ".join([generate_text(f"third {seed}", 30), *passage[:49], "Own end."]),
        ]
    result = collect_by_id(dedup_substrings(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert result[doc_id].text == (
            "Own start.  Own end." if doc_id % 3 == 1 else text
        )
        assert result[doc_id].removed_chars == len(text) - len(result[doc_id].text)


def test_band_count_is_derived_from_miss_rate():
    assert PassageRule().bands == 7
    assert PassageRule(miss_rate=0.05).bands == 3
    assert PassageRule(min_percent=100).bands == 1


def test_detects_near_duplicates_close_to_min_length(spark):
    # Synthetic passages of 50 to 60 words, each duplicated with one word replaced.
    texts = []
    for seed, length in enumerate([50] * 800 + [*range(51, 61)] * 20):
        passage = generate_words(f"short {seed}", length)
        texts += [
            " ".join(passage),
            " ".join([*passage[:25], "altered", *passage[26:]]),
        ]
    result = collect_by_id(dedup_substrings(create_documents_df(spark, texts)))
    assert [result[doc_id].text for doc_id in range(0, len(texts), 2)] == texts[::2]
    false_negatives = sum(
        result[doc_id].text != "" for doc_id in range(1, len(texts), 2)
    )
    assert false_negatives <= 3


def test_similarity_is_computed_over_entire_long_passage(spark):
    # Synthetic edits in the middle of a 90-word passage: (number of words deleted, words inserted,
    # whether the similarity is still at least 0.8).
    edits = [
        (1, [], True),
        (2, ["x", "y"], True),
        (0, ["x", "y"], True),
        (7, ["x"] * 7, False),
    ]
    texts, expected = [], []
    for seed, (num_deleted, inserted, is_similar) in enumerate(edits):
        passage = generate_words(f"long {seed}", 90)
        inserted = [f"{word}{i}" for i, word in enumerate(inserted)]
        variant = " ".join(
            [
                "Own start.",
                *passage[:44],
                *inserted,
                *passage[44 + num_deleted :],
                "Own end.",
            ]
        )
        texts += [" ".join([generate_text(seed, 30), *passage, "Other end."]), variant]
        expected += [texts[-2], "Own start.  Own end." if is_similar else variant]
    result = (
        dedup_substrings(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == expected


def test_keeps_unique_passage_between_long_duplicates(spark):
    before = generate_text("before", 600)
    unique = generate_text("own", 50)
    after = generate_text("after", 600)
    texts = [f"{before} {after}", f"{before} {unique} {after}"]
    assert (
        collect_by_id(dedup_substrings(create_documents_df(spark, texts)))[1].text
        == f" {unique} "
    )


def test_removes_chained_near_duplicates(spark):
    # Synthetic chains of variants, where each variant is similar only to its neighbours.
    texts = []
    for seed in range(60):
        passage = generate_words(f"chain {seed}", 50)
        texts.append(" ".join(passage))
        for position in (8, 16, 24, 32, 40):
            passage[position] = "altered"
            texts.append(" ".join(passage))
    result = collect_by_id(dedup_substrings(create_documents_df(spark, texts)))
    assert [result[doc_id].text for doc_id in range(0, len(texts), 6)] == texts[::6]
    false_negatives = sum(
        result[doc_id].text != "" for doc_id in range(len(texts)) if doc_id % 6
    )
    assert false_negatives == 0


def test_near_dedup_matches_brute_force(spark):
    """Use synthetic variants of earlier texts, with words deleted, inserted or replaced."""
    rng = random.Random(1)
    texts = [generate_words(f"root {seed}", 36) for seed in range(3)]
    for seed in range(45):
        words = list(rng.choice(texts))
        for edit in range(rng.randint(1, 4)):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 2)] = generate_words(
                f"{seed} {edit}", rng.randint(0, 2)
            )
        texts.append(words)
    rule = PassageRule(min_words=20, shingle_words=3)
    result = collect_by_id(
        dedup_substrings(create_documents_df(spark, map(" ".join, texts)), rule)
    )
    doc_shingles = [list(zip(words, words[1:], words[2:])) for words in texts]
    for index, current in enumerate(doc_shingles):
        removed = set()
        for earlier in doc_shingles[:index]:
            matches = [
                (i, earlier.index(shingle))
                for i, shingle in enumerate(current)
                if shingle in earlier
            ]
            for (first, earlier_first), (last, earlier_last) in combinations(
                matches, 2
            ):
                current_set = set(current[first : last + 1])
                earlier_set = set(earlier[earlier_first : earlier_last + 1])
                union_size = len(current_set | earlier_set) + max(
                    rule.tokens - len(earlier_set), 0
                )
                if (
                    len(current_set) >= rule.tokens
                    and 5 * len(current_set & earlier_set) >= 4 * union_size
                ):
                    removed.update(range(first, last + 3))
        expected_words = [
            word for i, word in enumerate(texts[index]) if i not in removed
        ]
        assert result[index].text.split() == expected_words


def test_handles_edge_case_rows(spark):
    passage = generate_text(0, 60, "bb")
    long_text = generate_text(1, 60_000)
    repetitive_text = "la " * 3000
    rows = [
        *[
            (1, passage),
            (1, passage),
            (2, f"é {passage}"),
            (2, f"é {passage}"),
            (None, passage),
        ],
        *[
            (3, None),
            (4, ""),
            (5, long_text),
            (6, long_text),
            (7, repetitive_text),
            (8, repetitive_text),
        ],
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = dedup_substrings(docs_df)
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        *[passage, passage, passage, "é ", "é "],
        *[None, "", long_text, "", repetitive_text, " "],
    ]
    assert collect_by_id(result_df)[2].spans == [(3, 3 + len(passage.encode()))]
    remaining_df = apply_edits(result_df)
    assert remaining_df.columns == docs_df.columns
    assert set(collect_by_id(remaining_df)) == {None, 1, 2, 3, 4, 5, 7}
