import time
from collections import defaultdict

import numpy as np

from tests.llm.support import create_documents_df, generate_text
from tests.support import measure_shuffle_write
from tidegate.llm.ragged import Ragged, mix64
from tidegate.llm.shared_keys import build_keyed_records, map_shared_keys
from tidegate.llm.stretches import find_duplicate_spans
from tidegate.llm.substring_dedup import PassageRule, dedup_substrings


def test_maps_records_to_first_occurrence_of_shared_key(spark):
    rows = [
        (key, doc_id, -doc_id % 7)
        for doc_id in range(300)
        for key in (0, 0, doc_id // 3, 1000 + doc_id)
    ]
    rows += [(0, 0, -1), (1299, 299, 5)]

    def build_records(batch):
        keys, doc_ids, positions = (
            batch[name].to_numpy() for name in ("key", "doc_id", "place")
        )
        return build_keyed_records(
            mix64(np.uint64(keys)), doc_ids, doc_ids == 9, place=positions, name=keys
        )

    def build_output_columns(records, first_records):
        aggregates = (
            first_records["last_doc"],
            np.int64(first_records["count"]),
            first_records["is_marked"].copy(),
        )
        return (
            records["name"],
            records["doc_id"],
            first_records["doc_id"],
            first_records["place"],
            *aggregates,
        )

    df = spark.createDataFrame(rows, "key long, doc_id long, place long").repartition(5)
    result = map_shared_keys(
        df.selectExpr("*", "'' AS text"),
        build_records,
        {"place": "i8", "name": "i8"},
        build_output_columns,
        "key long, doc_id long, first long, place long, last long, count long, is_marked boolean",
        size=2**24,
    )
    occurrences_by_key = defaultdict(list)
    for key, doc_id, position in rows:
        occurrences_by_key[key].append((doc_id, position))
    assert sorted(result.collect()) == sorted(
        (
            key,
            doc_id,
            *min(occurrences),
            max(occurrences)[0],
            len(occurrences),
            9 in dict(occurrences),
        )
        for key, occurrences in occurrences_by_key.items()
        for doc_id, _ in occurrences
        if len(dict(occurrences)) > 1
    )


def test_passages_are_shuffled_in_batches(spark):
    docs = create_documents_df(spark, [generate_text(i % 40, 2000) for i in range(50)])
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: dedup_substrings(docs).collect()
    )
    assert shuffled_rows < 5000


def test_rejects_periodic_texts_below_similarity_threshold_quickly():
    # Synthetic shingles: 25 of every 30 are shared, giving a Jaccard similarity of 25 / 35.
    shingles = np.tile(np.arange(30, dtype=np.uint64), 200)
    candidates = Ragged.of_lengths(
        np.where(shingles < 25, shingles, shingles + 100), np.array([len(shingles)])
    )
    start_time = time.thread_time()
    assert not list(
        find_duplicate_spans(
            shingles, candidates, np.arange(len(shingles)), PassageRule()
        )
    )
    assert time.thread_time() - start_time < 3
