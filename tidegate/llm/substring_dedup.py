"""Remove passages that are exact or near duplicates of text in an earlier document.

A passage is a sequence of `min_words` consecutive words, and its tokens are its word shingles.

1. Compute the min-hashes of all passages at once using compact windows. An interval join on the
   windows of two hash functions groups passages that share both min-hashes into an equivalence
   class. Each class is one record, keyed by those min-hashes. This is repeated for each LSH band.
2. Align each class with the first class in the corpus that has the same key, and verify every
   passage against its aligned source passage by the Jaccard similarity of their shingles.
3. A passage that fails verification may still duplicate another passage with the same key, and
   repetitive text may be misaligned. Fingerprint and group all such passages, so exact duplicates
   are never missed.
4. A deleted word or a cluster of edits makes every passage around it fail, even when the longer
   span is a near duplicate. To handle this, merge the matched classes into regions. If a region may
   still contain duplicates of earlier ones, verify whole spans (see `stretches`) against the
   regions where its rarest shingles first occur.
5. Verify any region that is still unresolved against every earlier region containing those
   shingles. They are chosen so that any source of a duplicate contains at least one, so no
   candidate is missed.

The number of comparisons is therefore linear, not quadratic, in the number of documents that share
a passage. Only distinct variants that match no first occurrence need an all-pairs comparison. That
comparison runs in blocks, so the pairs are never materialized.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.llm.compact_windows import compact_windows, join_intervals
from tidegate.llm.documents import select_texts_with_id, nest_original_row
from tidegate.llm.ragged import Ragged, mix64, concat_ranges, generate_hash_seeds
from tidegate.llm.shared_keys import (
    group_starts,
    build_keyed_records,
    map_shared_keys,
    total_bytes,
)
from tidegate.llm.stretches import choose_probes, find_duplicate_spans
from tidegate.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_slices,
    batches_to_rows,
)
from tidegate.llm.words import distinct, hash_shingles, split_words
from tidegate.operators.joins import join_summary
from tidegate.sources.storage import Materializer, materialize, scratch_tables

_HASHES_PER_BAND = 2
# Limit the number of bands per shuffle to bound the disk space used by their passage classes.
_BANDS_PER_PASS = 4
# Adjacent classes are verified together, in excerpts of about this many words.
_EXCERPT_WORDS = 1024
_PASSAGES_PER_BATCH = 8192
_REGIONS_PER_BLOCK = 256
_DOC_KEY = ("doc_id", "text_hash")
_PASSAGE_SCHEMA = "doc_id long, text_hash long, begin int, end int"
# A shingle seen in an earlier document: its position, frequency and the first region containing it.
_KNOWN_SHINGLE_DTYPE = np.dtype([("place", "i4"), ("count", "u4"), ("holder", "i8")])


@dataclass(frozen=True)
class PassageRule:
    """Similarity criteria for duplicate passages, and the number of LSH bands used to find them.

    Two passages with similarity `s` collide in a band with probability `s ** 2`. By default,
    `bands` is chosen so that at most `miss_rate` of the pairs at the threshold share no key.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    bands: int | None = None
    miss_rate: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "min_percent must lie in (0, 100], and miss_rate in (0, 1)"
            )
        if self.bands is None:
            band_miss_rate = 1 - (self.min_percent / 100) ** _HASHES_PER_BAND
            bands = (
                math.ceil(math.log(self.miss_rate, band_miss_rate))
                if band_miss_rate
                else 1
            )
            object.__setattr__(self, "bands", bands)
        if not 1 <= self.shingle_words <= self.min_words or self.bands < 1:
            raise ValueError("a passage must hold a shingle, and there must be a band")

    @property
    def tokens(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles that two similar spans share, counting repeats."""
        return -(-2 * self.tokens * self.min_percent // (100 + self.min_percent))


class _TileRegion(NamedTuple):
    """A region in a tile. For source regions, `wanted` and all later fields are None."""

    region: int
    doc_id: int
    text_hash: int
    begin: int
    excerpt: bytes
    wanted: list[int] | None
    first_holders: list[int] | None
    probes: list[int] | None
    tried: list[int] | None


def dedup_substrings(
    docs_df: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that duplicate a passage in a document with a smaller `doc_id`.

    A near duplicate must also begin and end with shingles from the earlier passage, which preserves
    the surrounding words. It can be any length of at least `min_words`, and may differ in length
    from its source. Matching ignores case and the type of whitespace.

    Returns one row per input row: `doc_id`, the new `text`, `removed_chars`, the removed `spans` as
    `[begin, end)` UTF-8 byte ranges in the original text, and the input row as `original`. Null and
    short texts, and rows without a `doc_id`, are left unchanged. Duplicate rows are treated as one
    document, and each receives that document's result.
    """
    corpus_df = select_texts_with_id(docs_df)
    with scratch_tables(docs_df.sparkSession) as store:
        with scratch_tables(docs_df.sparkSession) as store_temp:
            alignments_df = store_temp(_find_alignments(corpus_df, rule, store_temp))
            verification_df = store_temp(
                map_slices(
                    _fetch_excerpt_pairs(alignments_df, corpus_df),
                    partial(_verify_excerpt_pairs, rule),
                    f"{_PASSAGE_SCHEMA}, undecided binary",
                    by="excerpt",
                )
            )
            confirmed_df = verification_df.where("undecided IS NULL").drop("undecided")
            spans_df = store(
                _merge_spans(
                    confirmed_df.unionByName(
                        _find_exact_duplicates(verification_df, rule)
                    )
                )
            )
            regions = store(_distinct_regions(alignments_df, corpus_df, store_temp))
        spans_df = materialize(_add_duplicate_spans(spans_df, regions, rule, store))
    return _remove_spans(docs_df, spans_df)


def _union_all(dfs: Iterator[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _compute_passage_classes(
    rule: PassageRule, functions: Sequence[np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    """Return each class's `key`, anchor (word index of its first min-hash) and enclosing byte range.

    In repetitive text, adjacent classes have the same key. They are merged into one record and
    flagged with `is_marked`, because any of their anchors could be the correct one to align on.
    """
    words = split_words(batch["text"])
    tokens = hash_shingles(words.hashes, rule.shingle_words)
    keys, anchors = map(
        np.concatenate,
        zip(*(_compute_band_keys(tokens, seeds, rule) for seeds in functions)),
    )
    rows = tokens.owners[anchors]
    anchors -= tokens.offsets[rows]
    starts = group_starts(keys, rows, anchors // _EXCERPT_WORDS)
    rows = rows[starts]
    first_anchors = anchors[starts]
    last_anchors = anchors[np.roll(starts, -1) - 1]
    word_offsets = words.hashes.starts[rows]
    word_counts = words.hashes.lengths[rows]
    begins = words.begins[word_offsets + np.maximum(first_anchors - rule.tokens + 1, 0)]
    ends = words.ends[
        word_offsets + np.minimum(last_anchors + rule.min_words, word_counts) - 1
    ]
    return build_keyed_records(
        keys[starts],
        batch["doc_id"].to_numpy()[rows],
        last_anchors > first_anchors,
        anchor=np.int32(first_anchors),
        begin=np.int32(begins),
        end=np.int32(ends),
    )


def _compute_band_keys(
    tokens: Ragged, seeds: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage class's key for one band, and the token index of its first min-hash."""
    hashed_tokens = (Ragged(tokens.values * seed, tokens.offsets) for seed in seeds)
    min_indices = join_intervals(
        [compact_windows(hashes, rule.tokens) for hashes in hashed_tokens], rule.tokens
    )
    keys = seeds[0]
    for min_tokens in tokens.values[min_indices]:
        keys = mix64(min_tokens + keys)
    return keys, min_indices[0]


def _find_alignments(
    corpus_df: DataFrame, rule: PassageRule, store: Materializer
) -> DataFrame:
    """Align spans of each document with spans of the `source` where their keys first occur.

    Word `i` of the document's span aligns with word `i + lead` of the source's span.
    """
    band_seeds = generate_hash_seeds(rule.bands * _HASHES_PER_BAND).reshape(
        rule.bands, -1
    )
    fields = {"anchor": "i4", "begin": "i4", "end": "i4"}
    schema = (
        "doc_id long, source long, shift int, part int, anchor int, begin int, source_begin int,"
        " end int, source_end int, may_misalign boolean"
    )
    size = total_bytes(corpus_df)
    key_fns = (
        partial(_compute_passage_classes, rule, seeds)
        for seeds in batched(band_seeds, _BANDS_PER_PASS)
    )
    aligned_df = _union_all(
        store(
            map_shared_keys(
                corpus_df, key_fn, fields, _merge_aligned_classes, schema, size=size
            )
        )
        for key_fn in key_fns
    )
    first_word_expr = f"min(anchor) - {rule.tokens - 1}"
    return aligned_df.groupBy("doc_id", "source", "shift", "part").agg(
        *aliased_columns(
            begin="min(begin)",
            end="max(end)",
            source_begin="min(source_begin)",
            source_end="max(source_end)",
            may_misalign="any(may_misalign)",
            lead=f"greatest({first_word_expr}, 0) + shift - greatest({first_word_expr} + shift, 0)",
        )
    )


def _merge_aligned_classes(classes: np.ndarray, firsts: np.ndarray) -> Columns:
    """Merge classes in the same document chunk that align with the same source at the same shift."""
    shifts = firsts["anchor"] - classes["anchor"]
    keys = [
        classes["doc_id"],
        firsts["doc_id"],
        shifts,
        classes["anchor"] // _EXCERPT_WORDS,
    ]
    order = np.flatnonzero((keys[0] != keys[1]) | (shifts != 0) | firsts["is_marked"])
    order = order[np.lexsort([key[order] for key in keys])]
    starts = group_starts(*(key[order] for key in keys))
    min_columns = classes["anchor"], classes["begin"], firsts["begin"]
    max_columns = classes["end"], firsts["end"], firsts["is_marked"]
    return (
        *(key[order[starts]] for key in keys),
        *(np.minimum.reduceat(values[order], starts) for values in min_columns),
        *(np.maximum.reduceat(values[order], starts) for values in max_columns),
    )


def _fetch_excerpt_pairs(alignments_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Fetch both excerpts of each alignment. The two joins reuse the same shuffle of the texts."""
    contents_df = corpus_df.selectExpr("doc_id AS holder", "binary(text) AS content")
    source_excerpt_expr = "substr(content, source_begin + 1, source_end - source_begin)"
    return (
        alignments_df.join(contents_df, F.expr("holder = source"))
        .selectExpr(
            *alignments_df.columns,
            f"if(source < doc_id, {source_excerpt_expr}, NULL) AS opposite",
        )
        .join(contents_df, F.expr("holder = doc_id"))
        .selectExpr(
            "doc_id",
            "xxhash64(content) AS text_hash",
            "begin",
            "lead",
            "may_misalign",
            "substr(content, begin + 1, end - begin) AS excerpt",
            "opposite",
        )
    )


def _verify_excerpt_pairs(rule: PassageRule, pairs: pa.RecordBatch) -> Columns:
    """Return runs of confirmed duplicate passages, and runs of undecided passages with their text."""
    words = split_words(pairs["excerpt"])
    source_words = split_words(pairs["opposite"]).hashes
    target, source = (
        hash_shingles(side, rule.shingle_words) for side in (words.hashes, source_words)
    )
    passage_counts = np.maximum(words.hashes.lengths - rule.min_words + 1, 0)
    rows, starts = np.repeat(np.arange(len(target)), passage_counts), concat_ranges(
        0, passage_counts
    )
    target_idx = target.starts[rows] + starts

    shifts = pairs["lead"].to_numpy()
    source_starts = starts + shifts[rows]
    max_source_starts = source_words.lengths[rows] - rule.min_words
    aligned = np.flatnonzero(
        (source_starts >= 0) & (source_starts <= max_source_starts)
    )
    source_idx = source.starts[rows] + source_starts
    is_match = np.zeros(len(rows), bool)
    is_match[aligned], needs_jaccard = _compare_by_position(
        target, source, shifts, target_idx[aligned], source_idx[aligned], rule
    )
    recheck_idx = aligned[needs_jaccard]
    for offset in range(0, len(recheck_idx), _PASSAGES_PER_BATCH):
        batch_idx = recheck_idx[offset : offset + _PASSAGES_PER_BATCH]
        is_match[batch_idx] = _are_similar(
            sliding_window_view(target.values, rule.tokens)[target_idx[batch_idx]],
            sliding_window_view(source.values, rule.tokens)[source_idx[batch_idx]],
            rule.min_percent,
        )

    def find_runs(mask: np.ndarray) -> np.ndarray:
        continues_run = mask & np.roll(mask, 1) & (starts > 0)
        inner_masks = continues_run, np.roll(continues_run, -1)
        return np.stack([np.flatnonzero(mask & ~is_inner) for is_inner in inner_masks])

    undecided_runs = find_runs(
        ~is_match | pairs["may_misalign"].to_numpy(zero_copy_only=False)[rows]
    )
    first_passages, last_passages = np.hstack([undecided_runs, find_runs(is_match)])
    first_words, rows = words.hashes.starts[rows] + starts, rows[first_passages]
    begins = words.begins[first_words[first_passages]]
    ends = words.ends[first_words[last_passages] + rule.min_words - 1]
    excerpts = pairs["excerpt"].to_pylist()
    byte_offsets = pairs["begin"].to_numpy()[rows]
    texts = [
        excerpts[rows[run]][begins[run] : ends[run]]
        for run in range(undecided_runs.shape[1])
    ]
    return (
        pairs["doc_id"].take(rows),
        pairs["text_hash"].take(rows),
        byte_offsets + begins,
        byte_offsets + ends,
        texts + [None] * (len(rows) - len(texts)),
    )


def _compare_by_position(
    target: Ragged,
    source: Ragged,
    shifts: np.ndarray,
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the passages that match by position and those that need a set comparison.

    Both comparisons give the same result unless a shingle also occurs elsewhere in its excerpt pair.
    """
    rows = target.owners
    source_pos = concat_ranges(shifts, target.lengths)
    target_pos = np.flatnonzero((source_pos >= 0) & (source_pos < source.lengths[rows]))
    source_pos = (source_pos + source.starts[rows])[target_pos]
    is_equal = np.zeros(len(target.values), bool)
    is_source_matched = np.zeros(len(source.values), bool)
    is_equal[target_pos] = is_source_matched[source_pos] = (
        target.values[target_pos] == source.values[source_pos]
    )
    target_keys = target.values + rows.view(np.uint64)
    source_keys = source.values + source.owners.view(np.uint64)
    sorted_keys = np.sort(
        np.concatenate([target_keys, source_keys[~is_source_matched]])
    )
    repeated_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeat_counts = sum(
        _passage_sums(
            pc.is_in(keys, repeated_keys).to_numpy(zero_copy_only=False),
            starts,
            rule.tokens,
        )
        for keys, starts in ((target_keys, target_idx), (source_keys, source_idx))
    )
    match_counts = _passage_sums(is_equal, target_idx, rule.tokens)
    is_similar = (
        (match_counts >= rule.min_shared)
        & is_equal[target_idx]
        & is_equal[target_idx + rule.tokens - 1]
    )
    return is_similar, (repeat_counts > 0) & (match_counts < rule.tokens)


def _passage_sums(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Sum `values` over each passage. Summing shingle hashes gives the passage's fingerprint."""
    prefix_sums = np.cumsum(values)
    prefix_sums = np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])
    return prefix_sums[starts + length] - prefix_sums[starts]


def _are_similar(
    target: np.ndarray, source: np.ndarray, min_percent: int
) -> np.ndarray:
    """Compare passages, one per row, by the Jaccard similarity of their shingle sets."""

    def count_distinct(passages: np.ndarray) -> np.ndarray:
        sorted_tokens = np.sort(passages)
        return 1 + np.count_nonzero(
            sorted_tokens[:, 1:] != sorted_tokens[:, :-1], axis=1
        )

    is_similar = (source == target[:, :1]).any(axis=1) & (source == target[:, -1:]).any(
        axis=1
    )
    rows = np.flatnonzero(is_similar)
    sizes = count_distinct(target[rows])
    mismatches = np.count_nonzero(target != source, axis=1)[rows]
    # Passages with few mismatches meet the threshold regardless of which shingles differ.
    needs_jaccard = 100 * (sizes - mismatches) < min_percent * (sizes + mismatches)
    rows = rows[needs_jaccard]
    sizes = sizes[needs_jaccard]
    union_sizes = count_distinct(np.hstack([target[rows], source[rows]]))
    intersection_sizes = sizes + count_distinct(source[rows]) - union_sizes
    is_similar[rows] = 100 * intersection_sizes >= min_percent * union_sizes
    return is_similar


def _find_exact_duplicates(verification_df: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the runs of undecided passages that also occur in an earlier document."""

    def fingerprint_passages(runs: pa.RecordBatch) -> np.ndarray:
        words = split_words(runs["undecided"])
        tokens = hash_shingles(words.hashes, rule.shingle_words)
        passage_counts = tokens.lengths - rule.tokens + 1
        doc_ids, text_hashes, byte_offsets = (
            np.repeat(runs[name].to_numpy(), passage_counts)
            for name in (*_DOC_KEY, "begin")
        )
        first_words = concat_ranges(words.hashes.starts, passage_counts)
        return build_keyed_records(
            _passage_sums(
                tokens.values, concat_ranges(tokens.starts, passage_counts), rule.tokens
            ),
            doc_ids,
            text_hash=text_hashes,
            begin=np.int32(byte_offsets + words.begins[first_words]),
            end=np.int32(byte_offsets + words.ends[first_words + rule.min_words - 1]),
        )

    def merge_duplicate_passages(held: np.ndarray, firsts: np.ndarray) -> Columns:
        duplicates = held.take(np.flatnonzero(held["doc_id"] > firsts["doc_id"]))
        duplicates = duplicates.take(
            np.lexsort([duplicates[name] for name in ("begin", *_DOC_KEY)])
        )
        run_ids = np.cumsum(duplicates["begin"] > np.roll(duplicates["end"], 1))
        starts = group_starts(*(duplicates[name] for name in _DOC_KEY), run_ids)
        ends = np.maximum.reduceat(duplicates["end"], starts)
        return *(duplicates[name][starts] for name in (*_DOC_KEY, "begin")), ends

    undecided_df = verification_df.where("undecided IS NOT NULL")
    fields = {"text_hash": "i8", "begin": "i4", "end": "i4"}
    return map_shared_keys(
        undecided_df,
        fingerprint_passages,
        fields,
        merge_duplicate_passages,
        _PASSAGE_SCHEMA,
        by="undecided",
    )


def _distinct_regions(
    alignments_df: DataFrame, corpus_df: DataFrame, store: Materializer
) -> DataFrame:
    """Merge both sides of all alignments into regions, regardless of shift.

    Exact copies of an earlier document's region are dropped, since they are already marked for
    removal and add no new source text.
    """
    ranges_df = alignments_df.select("doc_id", "begin", "end").union(
        alignments_df.select("source", "source_begin", "source_end").distinct()
    )
    excerpt_expr = "substr(content, span.begin + 1, span.end - span.begin) AS excerpt"
    regions = store(
        corpus_df.selectExpr(
            "doc_id", "binary(text) AS content", "xxhash64(text) AS text_hash"
        )
        .join(_merge_spans(ranges_df, ["doc_id"]).hint("shuffle_hash"), "doc_id")
        .selectExpr(
            *_DOC_KEY,
            f"inline(transform(spans, span -> struct(span.begin, {excerpt_expr})))",
        )
        .selectExpr("*", "xxhash64(doc_id, text_hash, begin) AS region")
        .selectExpr("*", "xxhash64(excerpt) AS fingerprint")
    )
    first_docs_df = regions.groupBy("fingerprint").agg(
        *aliased_columns(first_doc="min(doc_id)")
    )
    earliest_df = join_summary(regions, first_docs_df, "fingerprint").where(
        "doc_id = first_doc"
    )
    return earliest_df.drop("fingerprint", "first_doc").distinct()


def _add_duplicate_spans(
    spans_df: DataFrame, regions: DataFrame, rule: PassageRule, store: Materializer
) -> DataFrame:
    """Extend `spans_df` with spans that duplicate part of a region in an earlier document."""
    shared_df = store(_find_shared_shingles(regions, rule))
    candidates_df = shared_df.where("is_suspect").select("region", "known")
    candidates_df = regions.join(candidates_df.hint("shuffle_hash"), "region")
    unresolved_df = store(
        _find_unresolved_regions(
            candidates_df.withColumn("tried", _empty_long_array()), spans_df, rule
        )
    )
    blocks_df = _assign_blocks(unresolved_df.withColumn("probes", _empty_long_array()))
    spans_df = store(
        _add_verified_spans(
            spans_df, blocks_df, store(_find_first_sources(blocks_df)), regions, rule
        )
    )
    unresolved_df = store(
        _find_unresolved_regions(
            unresolved_df.withColumn("tried", F.col("first_holders")), spans_df, rule
        )
    )
    if unresolved_df.isEmpty():
        return spans_df
    blocks_df = _assign_blocks(unresolved_df)
    sources_df = store(
        _find_first_sources(blocks_df)
        .union(_find_later_sources(blocks_df, shared_df))
        .distinct()
    )
    return _add_verified_spans(spans_df, blocks_df, sources_df, regions, rule)


def _empty_long_array() -> Column:
    return F.array().cast("array<long>")


def _find_shared_shingles(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Summarize the shingles that each region shares with other documents.

    `known` contains the shingles seen in earlier documents, and `circles` contains bucket keys for
    those shared with later documents. `is_suspect` flags regions with enough known shingles to
    contain a duplicate. `is_source` flags those that share enough with later documents to be the
    source of one.
    """
    return map_shared_keys(
        regions.select("region", "doc_id", "excerpt"),
        partial(_region_shingles, rule),
        {"region": "i8", "place": "i4"},
        partial(_summarize_shared_shingles, rule),
        "region long, doc_id long, known binary, circles array<long>,"
        " is_suspect boolean, is_source boolean",
        by="excerpt",
    ).where("is_suspect OR is_source")


def _region_shingles(rule: PassageRule, regions: pa.RecordBatch) -> np.ndarray:
    tokens = hash_shingles(split_words(regions["excerpt"]).hashes, rule.shingle_words)
    tokens = tokens.where(np.repeat(tokens.lengths >= rule.tokens, tokens.lengths))
    doc_ids, region_ids = (
        regions[name].to_numpy()[tokens.owners] for name in ("doc_id", "region")
    )
    positions = np.int32(concat_ranges(0, tokens.lengths))
    return build_keyed_records(
        tokens.values, doc_ids, region=region_ids, place=positions
    )


def _summarize_shared_shingles(
    rule: PassageRule, held: np.ndarray, firsts: np.ndarray
) -> Columns:
    order = np.argsort(
        np.unique(held["region"], return_inverse=True)[1] << 32 | held["place"]
    )
    held = held.take(order)
    firsts = firsts.take(order)
    starts = group_starts(held["region"])
    offsets = np.append(starts, len(held))
    occurs_earlier = held["doc_id"] > firsts["doc_id"]
    occurs_later = held["doc_id"] < firsts["last_doc"]
    known = np.rec.fromarrays(
        [held["place"], firsts["count"], firsts["region"]], _KNOWN_SHINGLE_DTYPE
    )
    known = Ragged(np.asarray(known), offsets).where(occurs_earlier)
    is_candidate = known.lengths >= rule.min_shared
    positions = known.values["place"]
    span_lengths = (
        positions[known.offsets[1:][is_candidate] - 1]
        - positions[known.starts[is_candidate]]
        + 1
    )
    is_candidate[np.flatnonzero(is_candidate)] = span_lengths >= rule.tokens
    bucket_keys = Ragged(
        _shingle_bucket_keys(firsts["region"], firsts["count"]), offsets
    )
    return (
        held["region"][starts],
        held["doc_id"][starts],
        known.to_binary(),
        distinct(
            bucket_keys.where(occurs_later & (held["region"] != firsts["region"]))
        ).to_lists(),
        is_candidate,
        Ragged(occurs_later, offsets).sums() >= rule.min_shared,
    )


def _shingle_bucket_keys(first_regions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bucket shingles by first region and log frequency, so a passage's shingles can share a lookup."""
    return first_regions ^ np.frexp(counts)[1]


def _find_unresolved_regions(
    candidates_df: DataFrame, spans_df: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return regions with words that a duplicate could still cover (`wanted`), plus search hints.

    The source of such a duplicate is either in `first_holders`, or contains one of the `probes` and
    therefore belongs to one of the buckets in `circles`. Sources in `tried` are already ruled out.
    Regions with the same `topic` (the blocking key) share most of their sources.
    """
    passthrough_columns = ["region", *_DOC_KEY, "begin", "excerpt", "known", "tried"]

    def add_search_hints(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["excerpt"])
        tokens = hash_shingles(words.hashes, rule.shingle_words)
        byte_offsets = np.repeat(batch["begin"].to_numpy(), words.hashes.lengths)
        begins = Ragged(byte_offsets + words.begins, words.hashes.offsets)
        known = Ragged.from_binary(batch["known"], _KNOWN_SHINGLE_DTYPE)
        span_bounds = Ragged.from_lists(batch["edges"])
        hints = []
        for row in range(len(batch)):
            remaining_words = np.flatnonzero(
                np.searchsorted(span_bounds[row], begins[row], "right") % 2 == 0
            )
            hints.append(
                _build_search_hints(tokens[row], known[row], remaining_words, rule)
            )
        return *(batch[name] for name in passthrough_columns), *map(list, zip(*hints))

    span_bounds_expr = (
        "flatten(transform(spans, span -> array(span.begin, span.end))) AS edges"
    )
    with_spans_df = candidates_df.join(
        spans_df.hint("shuffle_hash"), list(_DOC_KEY), "left"
    )
    return (
        map_slices(
            with_spans_df.selectExpr(*passthrough_columns, span_bounds_expr),
            add_search_hints,
            "region long, doc_id long, text_hash long, begin int, excerpt binary, known binary,"
            " tried array<long>, wanted array<long>, first_holders array<long>,"
            " probes array<long>, circles array<long>, topic long",
            by="excerpt",
        )
        .withColumn("first_holders", F.array_except("first_holders", "tried"))
        .where("size(first_holders) + size(probes) > 0")
    )


def _build_search_hints(
    tokens: np.ndarray,
    known: np.ndarray,
    remaining_words: np.ndarray,
    rule: PassageRule,
) -> tuple:
    """Compute `wanted`, `first_holders`, `probes`, `circles` and `topic` for one region."""
    counts, first_regions = np.zeros((2, len(tokens)), np.int64)
    counts[known["place"]], first_regions[known["place"]] = (
        known["count"],
        known["holder"],
    )
    candidate_words, probe_idx = choose_probes(tokens, counts, remaining_words, rule)
    if not len(candidate_words):
        return [], [], [], [], 0
    # A shingle that occurs only twice has no possible source other than its first region.
    frequent_idx = probe_idx[counts[probe_idx] > 2]
    max_count = counts[probe_idx].max()
    blocking_keys, key_counts = np.unique_counts(
        first_regions[(counts * 2 > max_count) & (counts < max_count * 2)]
    )
    return (
        candidate_words,
        np.unique(first_regions[probe_idx]),
        np.unique(tokens[frequent_idx]).view(np.int64),
        np.unique(
            _shingle_bucket_keys(first_regions[frequent_idx], counts[frequent_idx])
        ),
        blocking_keys[key_counts.argmax()],
    )


def _assign_blocks(unresolved_df: DataFrame) -> DataFrame:
    """Split the regions of each `topic` into blocks of bounded size, adding the block ID as `row`."""
    block_counts_df = unresolved_df.groupBy("topic").agg(
        *aliased_columns(rows=f"ceil(count(*) / {_REGIONS_PER_BLOCK})")
    )
    block_id_expr = "xxhash64(topic, pmod(region, rows)) AS row"
    return join_summary(unresolved_df, block_counts_df, "topic").selectExpr(
        "*", block_id_expr
    )


def _find_first_sources(blocks_df: DataFrame) -> DataFrame:
    """Pair each block (`row`) with every `source` region where one of its probes first occurs."""
    return blocks_df.selectExpr("row", "explode(first_holders) AS source").distinct()


def _find_later_sources(blocks_df: DataFrame, shared_df: DataFrame) -> DataFrame:
    """Pair each block (`row`) with every other `source` region that may contain one of its probes.

    Each bucket is looked up once per block rather than once per region.
    """
    block_buckets_df = (
        blocks_df.selectExpr("row", "doc_id", "explode(circles) AS circle")
        .groupBy("row", "circle")
        .agg(*aliased_columns(last_doc="max(doc_id)"))
    )
    source_buckets_df = shared_df.where("is_source").selectExpr(
        "region", "doc_id", "explode(circles) AS circle"
    )
    matched_df = block_buckets_df.join(source_buckets_df, "circle").where(
        "doc_id < last_doc"
    )
    return matched_df.selectExpr("row", "region AS source")


def _add_verified_spans(
    spans_df: DataFrame,
    blocks_df: DataFrame,
    sources_df: DataFrame,
    regions: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Verify each block's unresolved regions against its sources and add the matches to `spans_df`."""
    col_counts_df = sources_df.groupBy("row").agg(
        *aliased_columns(cols=f"ceil(count(*) / {_REGIONS_PER_BLOCK})")
    )
    explode_cols_expr = "explode(sequence(0, cols - 1)) AS col"
    tile_targets_df = join_summary(blocks_df, col_counts_df, "row").selectExpr(
        "*", explode_cols_expr
    )
    tile_sources_df = join_summary(sources_df, col_counts_df, "row").selectExpr(
        "row", "pmod(source, cols) AS col", "source AS region"
    )
    tile_keys = ["row", "col"]
    members_df = tile_targets_df.unionByName(
        tile_sources_df.hint("shuffle_hash").join(regions, "region"),
        allowMissingColumns=True,
    ).select(*tile_keys, *_TileRegion._fields)
    duplicates_df = map_batches(
        members_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "region"),
        lambda batches: rows_to_columns(_verify_tiles(rule, batches)),
        _PASSAGE_SCHEMA,
    )
    return _merge_spans(
        spans_df.selectExpr(*_DOC_KEY, "inline(spans)").unionByName(duplicates_df)
    )


def _verify_tiles(rule: PassageRule, batches: Batches) -> Iterator[tuple]:
    for _, rows in groupby(batches_to_rows(batches), key=lambda row: row[:2]):
        yield from _verify_tile(rule, [_TileRegion(*row[2:]) for row in rows])


def _verify_tile(rule: PassageRule, members: Sequence[_TileRegion]) -> Iterator[tuple]:
    """Yield the duplicate spans in a tile, which pairs an unresolved block with a source block."""
    words = split_words(
        pa.array([member.excerpt for member in members], pa.large_binary())
    )
    tokens = hash_shingles(words.hashes, rule.shingle_words)
    doc_ids = np.array([member.doc_id for member in members])
    is_source = np.array([member.wanted is None for member in members])
    row_by_source = {members[row].region: row for row in np.flatnonzero(is_source)}
    is_indexed = is_source & any(member.probes for member in members)
    index = distinct(tokens.where(np.repeat(is_indexed, tokens.lengths)))
    order = np.argsort(index.values.view(np.int64))
    index_tokens = index.values.view(np.int64)[order]
    index_rows = index.owners[order]
    for row in np.flatnonzero(~is_source):
        target, word_offset = members[row], words.hashes.starts[row]
        low, high = (
            index_tokens.searchsorted(np.int64(target.probes), side)
            for side in ("left", "right")
        )
        is_candidate = np.zeros(len(members), bool)
        is_candidate[index_rows[concat_ranges(low, high - low)]] = True
        is_candidate[
            [
                row_by_source[source]
                for source in target.first_holders
                if source in row_by_source
            ]
        ] = True
        is_candidate[
            [
                row_by_source[source]
                for source in target.tried
                if source in row_by_source
            ]
        ] = False
        if not len(
            candidate_rows := np.flatnonzero(is_candidate & (doc_ids < target.doc_id))
        ):
            continue
        source_tokens = tokens.take(candidate_rows)
        for first, last in find_duplicate_spans(
            tokens[row], source_tokens, np.array(target.wanted), rule
        ):
            begin = int(words.begins[word_offset + first])
            end = int(words.ends[word_offset + last])
            yield target.doc_id, target.text_hash, target.begin + begin, target.begin + end


def _merge_spans(passages_df: DataFrame, keys: Sequence[str] = _DOC_KEY) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into a sorted `spans` array."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY begin, end"
    prev_max_end_expr = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        passages_df.selectExpr("*", f"if(begin <= {prev_max_end_expr}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS span_no")
        .groupBy(*keys, "span_no")
        .agg(*aliased_columns(begin="min(begin)", end="max(end)"))
        .groupBy(*keys)
        .agg(*aliased_columns(spans="sort_array(collect_list(struct(begin, end)))"))
    )


def _remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove the given spans from each document's text.

    The spans table is small, so a shuffle hash join is used to stream the texts without sorting.
    """
    retained_segments_expr = """zip_with(
        concat(array(0), spans.end),
        concat(spans.begin, array(length(content))),
        (first, stop) -> string(substr(content, first + 1, stop - first)))"""
    return (
        nest_original_row(docs_df)
        .selectExpr("*", "xxhash64(string(original.text)) AS text_hash")
        .join(spans_df.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
        .selectExpr("*", "binary(string(original.text)) AS content")
        .selectExpr(
            "*",
            f"coalesce(array_join({retained_segments_expr}, ''), original.text) AS text",
        )
        .selectExpr(
            "doc_id",
            "text",
            "bigint(nvl2(spans, length(original.text) - length(text), 0)) AS removed_chars",
            "coalesce(spans, array()) AS spans",
            "original",
        )
    )
