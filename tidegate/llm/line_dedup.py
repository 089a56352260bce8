"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Candidate pairs come from a segment-partition index (`segment_index`) and are verified with a banded
bit-parallel edit distance (`edit_distance`), using only built-in Spark expressions. Exact
duplicates are collapsed first, the index stores hashes, and text is loaded only for candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql, evaluate_once
from tidegate.llm.collisions import find_duplicate_key_rows
from tidegate.llm.documents import has_words, select_texts_with_id, nest_original_row
from tidegate.llm.edit_distance import bigram_parity, passes_parity_filter, within_edits
from tidegate.llm.segment_index import SegmentIndex
from tidegate.sources.storage import materialize, scratch_tables

_LINES: Sql = r"split(text, '\n')"
# Larger buckets are pruned and, if still too large, verified in blocks of about this many lines.
_BLOCK_LINES = 512
# Buckets of at least this size have enough pairs to justify computing a parity sketch per line.
_HOT_BUCKET_LINES = 8


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Drop each line within `max_edits` edits of an earlier line, even if that line is dropped too.

    Lines are split on line feeds and ordered by `doc_id`, then position. If either line has fewer
    than `min_chars` code points, the pair must match exactly. Blank lines are always kept.

    Returns one row per input row: `doc_id`, the new `text`, `n_lines`, `removed_lines`, and the
    input row as `original`. Null text stays null and has no lines. Rows with a null `doc_id` pass
    through unchanged. Duplicate rows count as one document, and each receives its result.
    """
    if min_chars <= max_edits:
        raise ValueError(
            "min_chars must exceed max_edits, or some segments would be empty"
        )
    corpus = select_texts_with_id(docs)
    index = SegmentIndex(max_edits)
    with scratch_tables(docs.sparkSession) as checkpoint:
        distinct_lines = checkpoint(_first_occurrences(corpus, index, min_chars))
        entries = index.buckets(
            checkpoint(find_duplicate_key_rows(distinct_lines, _index_entries))
        )
        candidates = checkpoint(_load_candidate_lines(entries, corpus))
        bucket_lines = candidates.selectExpr("* EXCEPT (buckets)", "inline(buckets)")
        near_duplicates = _find_near_duplicates(
            index.thin_out(bucket_lines, "line", _BLOCK_LINES, checkpoint), index
        )
        retained_lines = materialize(
            distinct_lines.join(
                near_duplicates, ["doc_id", "line_no", "line_hash"], "left_anti"
            )
            .groupBy("doc_id")
            .agg(*aliased_columns(kept="collect_list(struct(line_no, line_hash))"))
        )
    return _rebuild_texts(
        nest_original_row(docs).join(retained_lines, "doc_id", "left")
    )


def _first_occurrences(
    corpus: DataFrame, index: SegmentIndex, min_chars: int
) -> DataFrame:
    """Return the first position and the index keys of each distinct non-blank line."""
    return (
        corpus.selectExpr("doc_id", f"posexplode({_LINES}) AS (line_no, line)")
        .where(has_words(F.col("line")))
        .selectExpr("*", "length(line) AS chars")
        .selectExpr(
            "struct(doc_id, line_no) AS place",
            "xxhash64(line) AS line_hash",
            "crc32(line) AS line_check",
            f"if(chars >= {min_chars}, {index.keys('line')}, NULL) AS keys",
        )
        .groupBy("line_hash", "line_check", "keys")
        .agg(*aliased_columns(place="min(place)"))
        .select("place.*", "line_hash", "keys")
    )


def _index_entries(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("doc_id", "line_no", "posexplode(keys) AS (slot, key)")


def _load_candidate_lines(entries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Load the text of each line in `entries`, collecting its index entries into `buckets`."""
    candidates_by_doc = (
        entries.repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(*aliased_columns(buckets="collect_list(struct(key, slot, size))"))
        .groupBy("doc_id")
        .agg(*aliased_columns(wanted="collect_list(struct(line_no, buckets))"))
    )
    line_struct = "struct(w.line_no AS line_no, w.buckets AS buckets, get(lines, w.line_no) AS line)"
    in_hot_bucket = f"array_max(buckets.size) >= {_HOT_BUCKET_LINES}"
    return (
        corpus.join(candidates_by_doc, "doc_id")
        .selectExpr("doc_id", "wanted", f"{evaluate_once(_LINES)} AS lines")
        .selectExpr("doc_id", f"inline(transform(wanted, w -> {line_struct}))")
        .selectExpr(
            "*", f"if({in_hot_bucket}, {bigram_parity('line')}, NULL) AS parity"
        )
    )


def _find_near_duplicates(bucket_lines: DataFrame, index: SegmentIndex) -> DataFrame:
    """Find near duplicates of earlier lines. The semi join stops at a line's first match per block."""
    bucket_lines = bucket_lines.selectExpr(
        "*", f"int(ceil(size / {_BLOCK_LINES})) AS blocks"
    )
    earlier = bucket_lines.selectExpr(
        "*", "pmod(hash(doc_id, line_no), blocks) AS block"
    ).alias("e")
    later = bucket_lines.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    ).alias("l")
    join_condition = f"""l.key = e.key AND l.block = e.block AND if(
        (e.doc_id < l.doc_id OR e.doc_id = l.doc_id AND e.line_no < l.line_no)
            AND ({index.is_segment("e.slot")} OR {index.is_segment("l.slot")})
            AND {passes_parity_filter("e.parity", "l.parity", index.max_edits)},
        {within_edits("e.line", "l.line", index.max_edits)},
        false)"""
    return later.join(earlier, F.expr(join_condition), "left_semi").selectExpr(
        "doc_id", "line_no", "xxhash64(line) AS line_hash"
    )


def _rebuild_texts(docs: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in the `kept` column."""
    lines = F.col("lines")
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    retained_idx = F.filter(
        "kept", lambda k: F.xxhash64(F.get(lines, k.line_no)) == k.line_hash
    ).line_no
    exempt_idx = F.transform(
        lines, lambda line, i: F.when(F.isnull("doc_id") | ~has_words(line), i)
    )
    output_idx = F.concat(
        F.coalesce(retained_idx, F.array()), F.array_compact(exempt_idx)
    )
    text = F.array_join(F.transform("staying", lambda i: F.get(lines, i)), "\n")
    return (
        docs.withColumn("lines", F.split(F.col("original.text").cast("string"), "\n"))
        .withColumn("staying", F.sort_array(output_idx))
        .select(
            "doc_id",
            text.alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - F.coalesce(F.array_size("staying"), n_lines))
            .cast("long")
            .alias("removed_lines"),
            "original",
        )
    )
