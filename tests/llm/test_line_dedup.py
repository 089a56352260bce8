import random

import pytest

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tidegate.llm import line_dedup
from tidegate.llm.documents import apply_edits
from tidegate.llm.edit_distance import bigram_parity, passes_parity_filter, within_edits
from tidegate.llm.line_dedup import dedup_lines
from tidegate.llm.segment_index import SegmentIndex
from tidegate.sources.storage import materialize

LETTERS = "abé😀 "


def levenshtein_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


def brute_force_dedup_lines(texts, max_edits, min_chars):
    seen, results = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            is_duplicate = line in seen or any(
                min(len(line), len(seen_line)) >= min_chars
                and abs(len(line) - len(seen_line)) <= max_edits
                and levenshtein_distance(line, seen_line) <= max_edits
                for seen_line in seen
            )
            kept_lines += [] if line.strip() and is_duplicate else [line]
            seen += [line] if line.strip() else []
        results.append("\n".join(kept_lines))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    bases = (
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 9, 80])))
        for _ in range(600)
    )
    pairs = [
        (base, apply_random_edits(rng, base, rng.randint(0, max_edits + 4)))
        for base in bases
    ]
    parity_filter = passes_parity_filter(
        bigram_parity("x"), bigram_parity("y"), max_edits
    )
    result = table(spark, pairs, "x string, y string").selectExpr(
        "x", "y", within_edits("x", "y", max_edits), parity_filter
    )
    for left, right, is_match, passes_filter in result.collect():
        assert is_match == (levenshtein_distance(left, right) <= max_edits), (
            left,
            right,
        )
        assert passes_filter or not is_match


@pytest.mark.parametrize("max_edits", [2, 3])
def test_dedup_matches_brute_force_when_buckets_are_split(
    spark, monkeypatch, max_edits
):
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 4)
    rng = random.Random(max_edits)
    bases = ["".join(rng.choices(LETTERS, k=rng.randint(4, 30))) for _ in range(20)]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(bases), rng.randint(0, 5))
            for _ in range(6)
        )
        for _ in range(50)
    ]
    result = collect_by_id(
        dedup_lines(create_documents_df(spark, texts), max_edits, min_chars=8)
    )
    assert [result[doc_id].text for doc_id in range(50)] == brute_force_dedup_lines(
        texts, max_edits, 8
    )


def test_splits_skewed_bucket_of_templated_lines(spark):
    """Each even-numbered line has a near-duplicate with one extra character."""
    index = SegmentIndex(2)
    hash_expr = "left(md5(string(id div 2)), 10)"
    line_expr = f"'By ' || {hash_expr} || ', who wrote this in the usual place as ' || reverse({hash_expr})"
    entries = (
        spark.range(4000)
        .selectExpr("id", f"{line_expr} || repeat('!', int(id % 2)) AS line")
        .selectExpr("*", "length(line) AS chars")
        .selectExpr("id", "line", f"posexplode({index.keys('line')}) AS (slot, key)")
    )
    skewed_buckets = materialize(index.buckets(entries))
    split_buckets = materialize(
        index.thin_out(skewed_buckets, "line", 100, materialize)
    )
    assert skewed_buckets.selectExpr("max(size)").first()[0] == 4000
    assert split_buckets.selectExpr("max(size)").first()[0] <= 100
    pair_groups = (
        split_buckets.selectExpr("key", "id", "id div 2 AS pair")
        .distinct()
        .groupBy("key", "pair")
    )
    assert (
        pair_groups.count().where("count = 2").select("pair").distinct().count() == 2000
    )


def test_handles_edge_case_rows(spark):
    line = generate_text(1, 12)
    long_line = generate_text(2, 30_000)
    rows = [
        (1, f"{line}\n\n \n{line}\n"),
        (1, f"{line}\n\n \n{line}\n"),
        (2, None),
        (3, ""),
        (None, line),
        (4, f"{long_line}\nYes."),
        (5, f"x{long_line[1:-1]}\nYes!\n\nYes."),
        (6, line + "!"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = dedup_lines(docs)
    actual = [tuple(row) for row in result.drop("original").orderBy("doc_id").collect()]
    assert actual == [
        (None, line, 1, 0),
        *[(1, f"{line}\n\n \n", 5, 1)] * 2,
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, f"{long_line}\nYes.", 2, 0),
        (5, "Yes!\n", 4, 2),
        (6, "", 1, 1),
    ]
    deduplicated = apply_edits(result)
    assert deduplicated.columns == docs.columns
    assert set(collect_by_id(deduplicated)) == {None, 1, 2, 3, 4, 5}
    assert (
        collect_by_id(deduplicated)[5].n_chars,
        collect_by_id(deduplicated)[5].kept,
    ) == (5, "mine")
    assert "Python" not in deduplicated._jdf.queryExecution().executedPlan().toString()
