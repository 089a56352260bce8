"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. A single pass computes each document's shingle set digest and SuperMinHash signature, truncated
   to one byte per slot. Documents with identical sets are collapsed into one node.
2. Signatures are split into LSH bands. Documents that share a band and match in enough slots are
   connected into candidate clusters.
3. Full shingle sets are recomputed only for documents in a candidate cluster. Matches are verified
   by exact Jaccard similarity, and union-find produces the connected components.

No step materializes the list of pairs in a bucket or group; see `union_find`.
"""

from collections.abc import Callable, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.llm.collisions import find_duplicate_key_rows
from tidegate.llm.documents import select_texts_with_id, select_texts, nest_original_row
from tidegate.llm.ragged import Ragged
from tidegate.llm.superminhash import (
    NUM_SLOTS,
    max_band_width,
    min_matching_slots,
    compute_signatures,
)
from tidegate.llm.tasks import Columns, map_slices
from tidegate.llm.union_find import BLOCK_ROWS, connect_within_groups
from tidegate.llm.words import distinct, hash_shingles, split_words
from tidegate.sources.storage import materialize, scratch_tables

# Allowed false negative rate of each of the two signature filters for a pair at the threshold.
_MISS_RATE = 5e-6
_SHINGLES_PER_PRODUCT = 4096


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents connected by a shingle Jaccard similarity of at least `min_percent`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in
    the connected component) and `kept` (whether that is this document). A text with fewer than
    `shingle_words` words is a single shingle. Null or blank texts have no shingles and never match.
    Rows with a null `doc_id` never match either: they are kept, with a null component. Duplicate
    rows get identical results.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    with scratch_tables(docs.sparkSession) as store:
        sketches_df = store(
            map_slices(
                select_texts(docs),
                partial(_compute_sketches, shingle_words),
                "doc_id long, n_shingles long, digest binary, sketch binary",
            )
        )
        distinct_df = store(
            sketches_df.where("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest", "sketch")
            .agg(*aliased_columns(node="min(doc_id)"))
        )
        width = max_band_width(min_percent / 100, _MISS_RATE)
        candidates_df = connect_within_groups(
            store(
                find_duplicate_key_rows(distinct_df, partial(_explode_lsh_bands, width))
            ).selectExpr("key AS group", "node", f"{NUM_SLOTS} AS bytes"),
            distinct_df.selectExpr("node", "sketch AS payload"),
            partial(
                _make_sketch_comparator,
                min_matching_slots(min_percent / 100, _MISS_RATE),
            ),
            block_rows,
        )
        shingles_df = store(
            _load_shingle_sets(select_texts_with_id(docs), candidates_df, shingle_words)
        )
        components_df = connect_within_groups(
            shingles_df.select("group", "node", "bytes"),
            shingles_df.select("node", "payload"),
            partial(_make_jaccard_comparator, min_percent),
            block_rows,
        )
        lookup_df = distinct_df.join(components_df, "node", "left").select(
            "digest", "node", "component"
        )
        component_expr = "nvl2(doc_id, coalesce(component, node, doc_id), NULL)"
        return materialize(
            sketches_df.join(lookup_df, "digest", "left")
            .selectExpr("doc_id", "n_shingles", f"{component_expr} AS component_id")
            .selectExpr("*", "doc_id <=> component_id AS kept")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, deduplicated on non-null `doc_id`."""
    groups_df = near_duplicate_groups(docs, shingle_words, min_percent)
    nested_df = nest_original_row(docs)
    deduped_df = nested_df.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    kept_df = deduped_df.join(
        groups_df.where("kept").select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return kept_df.unionByName(nested_df.where("doc_id IS NULL")).select("original.*")


def _shingle_sets(text: pa.Array, shingle_words: int) -> Ragged:
    return distinct(hash_shingles(split_words(text).hashes, shingle_words))


def _compute_sketches(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    sets = _shingle_sets(batch["text"], shingle_words)
    digests = [blake2b(sets[row], digest_size=16).digest() for row in range(len(sets))]
    sketches = [row.tobytes() for row in compute_signatures(sets).astype(np.uint8)]
    return batch["doc_id"], sets.lengths, digests, sketches


def _explode_lsh_bands(width: int, sketches: DataFrame) -> DataFrame:
    bands_df = sketches.selectExpr(
        "*", f"explode(sequence(0, {NUM_SLOTS // width - 1})) AS band"
    )
    key_expr = f"xxhash64(band, substr(sketch, band * {width} + 1, {width}))"
    return bands_df.selectExpr(f"{key_expr} AS key", "node")


def _load_shingle_sets(
    corpus: DataFrame, candidates_df: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = _shingle_sets(batch["text"], shingle_words)
        return batch["group"], batch["doc_id"], 8 * sets.lengths, sets.to_binary()

    members_df = candidates_df.select(
        F.col("component").alias("group"),
        F.explode(F.array("node", "component")).alias("doc_id"),
    )
    texts_df = corpus.join(members_df.distinct(), "doc_id").dropDuplicates(["doc_id"])
    return map_slices(
        texts_df, shingle_batch, "group long, node long, bytes long, payload binary"
    )


def _make_sketch_comparator(min_equal: int, payloads: Sequence[bytes]) -> Callable:
    sketches = np.frombuffer(b"".join(payloads), np.uint8).reshape(-1, NUM_SLOTS)
    return (
        lambda row, candidates: (sketches[candidates] == sketches[row]).sum(axis=1)
        >= min_equal
    )


def _make_jaccard_comparator(min_percent: int, payloads: Sequence[bytes]) -> Callable:
    sets = Ragged.from_binary(pa.array(payloads), np.uint64)
    sizes = sets.lengths
    intersection_sizes = _intersection_sizes(sets)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        overlap = intersection_sizes[row, candidates]
        return 100 * overlap >= min_percent * (sizes[row] + sizes[candidates] - overlap)

    return is_similar


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, skipping shingles unique to one set."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = sets.owners[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1]])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    num_columns = int(columns[-1]) + 1 if len(columns) else 0
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_columns, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_PRODUCT, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
