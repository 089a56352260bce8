"""Format conversations as training text with a loss mask, and validate their turn order.

Formatting a turn needs only the state machine's previous state, so a conversation is never
collected into one row, and very long conversations are distributed across tasks.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.columns import aliased_columns
from tidegate.llm.chat_template import INSTRUCTION_TEMPLATE, START_STATE, ChatTemplate
from tidegate.llm.tasks import Batches, rows_to_columns, map_batches, batches_to_rows
from tidegate.operators.ordered import BLOCK_SIZE

_MAX_TURN_SENTINEL = 2**63 - 1


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per turn: `conv_id`, zero-based `position`, `role`, `segments` (each a `text` and
    a `loss` flag), `violation` (null for a valid role transition) and `may_end`. A conversation's
    text is its segments concatenated in order. Out-of-order turns are flagged but still formatted.
    Each `part` is formatted in one task, and `is_split` marks conversations with multiple parts.

    Null text and roles are treated as empty. Null turns sort last, ties are broken by role and then
    text, and duplicate rows count as separate turns. Rows with a null `conv_id` form one
    conversation.
    """
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn), {_MAX_TURN_SENTINEL}) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    role, state = F.col("role"), F.col("state")
    is_allowed = reduce(
        lambda acc, transition: F.when(
            state == transition[0], role.isin(*transition[1])
        ).otherwise(acc),
        template.transitions.items(),
        F.lit(False),
    )
    return _with_states(normalized_df).select(
        "conv_id",
        "position",
        role,
        _segments(template, is_first=F.col("position") == 0).alias("segments"),
        F.when(~is_allowed, F.format_string("'%s' after '%s'", role, state)).alias(
            "violation"
        ),
        role.isin(*template.accepting).alias("may_end"),
        "part",
        "is_split",
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute digests from each conversation's formatted text and loss mask to audit an export.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over roles and texts, each newline-terminated),
    `loss_chars` and `loss_sha256` (over the unescaped text included in the loss), `formatted_chars`,
    `in_order` and `finished`. Hashing is sequential, so each conversation streams through one task,
    which keeps only a few turns in memory at a time.
    """

    def digest_conversation(turns: Iterable[tuple]) -> tuple:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        in_order, finished = True, False
        for _, texts, loss_mask, violation, may_end in turns:
            for role, text in template.parse("".join(texts)):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = template.unescape(
                "".join(text for text, loss in zip(texts, loss_mask) if loss)
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += sum(map(len, texts))
            in_order = in_order and violation is None
            finished = may_end
        summary = (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return *summary, in_order, finished

    def digest_partition(batches: Batches) -> Iterator[tuple]:
        for conv_id, turns in groupby(
            batches_to_rows(batches), key=lambda turn: turn[0]
        ):
            yield conv_id, *digest_conversation(turns)

    # Freshly formatted rows are already partitioned by part, so only split conversations shuffle.
    unsplit_df = formatted_df.where("NOT is_split").repartition("conv_id", "part")
    return map_batches(
        unsplit_df.union(formatted_df.where("is_split").repartition("conv_id"))
        .sortWithinPartitions("conv_id", "position")
        .select("conv_id", "segments.text", "segments.loss", "violation", "may_end"),
        lambda batches: rows_to_columns(digest_partition(batches)),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long, in_order boolean, finished boolean",
    )


def _with_states(turns_df: DataFrame) -> DataFrame:
    """Add each turn's `position` and the state machine's `state` before that turn.

    Each part starts with a seed row with a null `turn` that carries over the last role and turn
    count from the preceding parts.
    """
    part_window = "(PARTITION BY conv_id ORDER BY part)"
    turn_window = "PARTITION BY conv_id, part ORDER BY turn, role, text"
    running_window = f"({turn_window} ROWS UNBOUNDED PRECEDING)"
    turns_df = turns_df.selectExpr("*", f"turn div {BLOCK_SIZE} AS part")
    seed_df = (
        turns_df.groupBy("conv_id", "part")
        .agg(*aliased_columns(n_turns="count(*)", last="max(struct(turn, role))"))
        .selectExpr(
            "conv_id",
            "part",
            f"lag(last.role, 1, '{START_STATE}') OVER {part_window} AS role",
            f"sum(n_turns) OVER {part_window} - n_turns AS earlier_turns",
            "count(*) OVER (PARTITION BY conv_id) > 1 AS is_split",
        )
    )
    return (
        turns_df.unionByName(seed_df, allowMissingColumns=True)
        .selectExpr(
            *turns_df.columns,
            f"first(earlier_turns) OVER {running_window} + count(turn) OVER {running_window} - 1 AS position",
            f"lag(role) OVER ({turn_window}) AS state",
            f"first(is_split) OVER {running_window} AS is_split",
        )
        .where("turn IS NOT NULL")
    )


def _segments(template: ChatTemplate, is_first: Column) -> Column:
    """Build a turn's segments: opening marker, escaped text and closing marker."""

    def escape_column(col_name: str) -> Column:
        return reduce(
            lambda text, replacement: F.replace(text, *map(F.lit, replacement)),
            template.escapes(),
            F.col(col_name),
        )

    def get_role_attr(attr: str, default: Column) -> Column:
        role_cases = (
            F.when(F.col("role") == name, F.lit(getattr(role, attr)))
            for name, role in template.roles.items()
        )
        return F.coalesce(*role_cases, default)

    role_marker, separator, closing = map(F.lit, template.stranger)
    prefix = F.when(is_first, template.prefix).otherwise("")
    opening = get_role_attr(
        "opening", F.concat(role_marker, escape_column("role"), separator)
    )
    segments = (
        (F.concat(prefix, opening), F.lit(False)),
        (escape_column("text"), get_role_attr("loss_on_text", F.lit(False))),
        (
            get_role_attr("closing", closing),
            get_role_attr("loss_on_closing", F.lit(False)),
        ),
    )
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
