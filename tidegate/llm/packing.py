"""Pack documents into fixed-length training sequences that each follow a target source mix.

Each source's documents are queued in hash order. Deficit round-robin interleaves tokens from the
queues, and the resulting stream is split into windows. A running total gives each document's queue
position, which fully determines how it is split into pieces. Tokens are therefore shuffled once,
in evenly sized blocks regardless of source skew, and only the final sequence needs padding.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.llm.deficit_round_robin import Rounds
from tidegate.llm.ragged import Ragged, concat_ranges
from tidegate.llm.tasks import Columns, map_slices
from tidegate.llm.vocabulary import BYTES_PER_BATCH, Vocabulary
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import Ordering, with_running_aggregates
from tidegate.sources.storage import materialize

_BLOCK_TOKENS = 2**16
_MAX_BLOCK_BITS = 20
_QUEUE_LOOKUP_SCHEMA = pa.schema({"queue": pa.int32(), "owner": pa.string()})


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the ids into sequences of `window` tokens.

    `weights` sets the target proportions by `source`. They apply until a source is exhausted, and
    sources without a weight come last. By default each source's target is its share of all tokens,
    which holds for the whole output. In that case every source allocated at least one token per
    window gets a dedicated queue, including the null source. The rest share one queue, where whole
    documents are interleaved in proportion to each source's token count.

    Returns one row per piece: `doc_id`, `source`, `start` in its document, `length`, `doc_tokens`,
    `sequence_id`, `offset` in that sequence, and `ids` as little-endian unsigned 32-bit integers.
    A null or empty text is just `end_id`. All rows are packed, including duplicates and null ids.
    """
    if (
        window < 1
        or end_id < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError("the window must be positive, and no id or weight negative")
    id_type = np.min_scalar_type(max(vocabulary.size - 1, end_id))
    encoded_df = materialize(_encode_documents(docs, vocabulary, end_id, id_type))
    sizes, shared_tokens = _queue_sizes(encoded_df, weights, window)
    totals = [*sizes.values(), shared_tokens]
    rounds = Rounds.plan(
        totals, [*map(weights.get, sizes), 0] if weights else totals, window
    )

    queue_lookup = pa.table(
        [range(len(sizes)), list(sizes)], schema=_QUEUE_LOOKUP_SCHEMA
    )
    queue_lookup = F.broadcast(docs.sparkSession.createDataFrame(queue_lookup))
    assigned_df = encoded_df.join(
        queue_lookup, F.expr("source <=> owner"), "left"
    ).drop("owner")
    queued_df = _with_shuffled_positions(
        assigned_df.where("queue IS NOT NULL"), "queue", max(totals)
    )
    if shared_tokens:
        shared_df = assigned_df.where("queue IS NULL").fillna({"queue": len(sizes)})
        queued_df = queued_df.unionByName(
            _with_round_robin_positions(shared_df, shared_tokens)
        )
    return map_slices(
        queued_df,
        partial(_split_into_pieces, rounds, window, id_type),
        "doc_id long, source string, start long, length long, doc_tokens long,"
        " sequence_id long, offset long, ids binary",
        by="ids",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `boundaries` and `ids`.

    `boundaries` holds the start offset of each piece, for building an attention mask. A short
    sequence is padded to `window`, unless its length is a power of two.
    """
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    concat_expr = (
        "aggregate(parts.ids, binary(''), (so_far, part) -> concat(so_far, part))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                n_tokens="sum(length)",
                parts="sort_array(collect_list(struct(offset, ids)))",
            )
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.offset AS boundaries",
            f"concat({concat_expr}, {padding_expr}) AS ids",
        )
    )


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.encode(batch["text"])
        terminated_ids = np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id)
        ids = Ragged.of_lengths(terminated_ids, ids.lengths + 1)
        return (
            batch["doc_id"],
            batch["source"],
            batch["draw"],
            ids.lengths,
            ids.to_binary(),
        )

    return map_slices(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "string(source) AS source",
            "xxhash64(doc_id, source, text) AS draw",
            "string(text) AS text",
        ),
        encode,
        "doc_id long, source string, draw long, doc_tokens long, ids binary",
        max_bytes=BYTES_PER_BATCH,
    )


def _queue_sizes(
    encoded_df: DataFrame, weights: Mapping[str, float] | None, window: int
) -> tuple[dict[str | None, int], int]:
    """Return the token count of each source with a dedicated queue, and of the shared queue."""
    total = encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0
    sources_df = encoded_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights:
        dedicated_df = sources_df.where(F.col("source").isin(*weights))
    else:
        # At most `window` sources can reach this threshold, which bounds the collect below.
        dedicated_df = sources_df.where(f"tokens >= {-(-total // window)}")
    sizes = dict(
        sorted(dedicated_df.collect(), key=lambda row: (row.source is None, row.source))
    )
    return sizes, total - sum(sizes.values())


def _block_bits(num_tokens: int) -> int:
    return min(max(1, (num_tokens // _BLOCK_TOKENS).bit_length()), _MAX_BLOCK_BITS)


def _with_shuffled_positions(docs: DataFrame, key: str, max_tokens: int) -> DataFrame:
    """Add `position`, each document's token offset within its `key` partition, in hash order."""
    order = Ordering(
        [key], ["draw", "doc_id"], f"shiftright(draw, {64 - _block_bits(max_tokens)})"
    )
    return with_running_aggregates(docs, order, position=("sum", "doc_tokens")).fillna(
        {"position": 0}
    )


def _with_round_robin_positions(shared_df: DataFrame, num_tokens: int) -> DataFrame:
    """Add each document's `position` in the shared queue, using a second deficit round-robin.

    Each source accrues credit in proportion to its token count, and a document is `due` once the
    credit covers a set fraction of it. The fraction varies by source to stagger the due times.
    """
    keyed_df = shared_df.selectExpr("*", "struct(source) AS origin")
    totals_df = keyed_df.groupBy("origin").agg(
        *aliased_columns(tokens="sum(doc_tokens)")
    )
    due_expr = f"(position + doc_tokens * (pmod(xxhash64(source), {2**32}) / {2**32})) / tokens AS due"
    scheduled_df = join_summary(
        _with_shuffled_positions(keyed_df, "source", num_tokens), totals_df, "origin"
    )
    order = Ordering(
        ["queue"],
        ["due", "draw", "doc_id"],
        f"int(due * {2 ** _block_bits(num_tokens)})",
    )
    scheduled_df = materialize(scheduled_df.selectExpr(*shared_df.columns, due_expr))
    queued_df = with_running_aggregates(
        scheduled_df, order, position=("sum", "doc_tokens")
    )
    return queued_df.fillna({"position": 0}).drop("due")


def _split_into_pieces(
    rounds: Rounds, window: int, id_type: np.dtype, docs: pa.RecordBatch
) -> Columns:
    """Split each document at round-robin visit boundaries, then at window boundaries."""
    queues, positions, sizes = (
        docs[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    first_rounds = rounds.round_of(queues, positions)
    visit_counts = rounds.round_of(queues, positions + sizes - 1) - first_rounds + 1
    rows = np.repeat(np.arange(len(docs)), visit_counts)
    queue_starts, queue_ends, output_offsets = rounds.visits(
        queues[rows], concat_ranges(first_rounds, visit_counts)
    )
    # `doc_starts` is where the document would start in the output if this visit emitted all of it.
    doc_starts = output_offsets + positions[rows] - queue_starts
    starts = np.maximum(output_offsets, doc_starts)
    ends = np.minimum(
        output_offsets + queue_ends - queue_starts, doc_starts + sizes[rows]
    )

    window_counts = (ends - 1) // window - starts // window + 1
    visit_indices = np.repeat(np.arange(len(rows)), window_counts)
    sequence_ids = concat_ranges(starts // window, window_counts)
    rows = rows[visit_indices]
    starts = np.maximum(starts[visit_indices], sequence_ids * window)
    lengths = np.minimum(ends[visit_indices], (sequence_ids + 1) * window) - starts
    ids = Ragged.from_binary(docs["ids"], id_type).values.astype("<u4")
    return (
        docs["doc_id"].take(rows),
        docs["source"].take(rows),
        starts - doc_starts[visit_indices],
        lengths,
        sizes[rows],
        sequence_ids,
        starts % window,
        Ragged.of_lengths(ids, lengths).to_binary(),
    )
