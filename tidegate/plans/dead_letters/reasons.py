"""Dead-letter queue (DLQ) failure reason metrics and samples."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS, SECOND_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns, global_aggregate, safe_divide
from tidegate.operators.letters import read_dead_letters
from tidegate.operators.ordered import top_per_group, with_rank
from tidegate.schemas import DEAD_LETTER_TOPIC, POSITION_COLUMNS
from tidegate.sources import tables
from tidegate.sources.storage import materialize

SAMPLE_SIZE = 200
SAMPLE_SIZE_PER_REASON = 100

_ARRIVAL_ORDER = ["arrived_at", *POSITION_COLUMNS]


def count_reasons(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per reason prefix."""
    return dead_letters.groupBy("reason_prefix").agg(
        *aliased_columns(letters="count(*)")
    )


def rank_reasons(dead_letters: DataFrame) -> DataFrame:
    """Compute each reason prefix's share and rank. Free-text reasons may have high cardinality."""
    ranked = with_rank(
        count_reasons(dead_letters), "struct(-letters, reason_prefix)", "rank_no"
    )
    share = safe_divide("letters", global_aggregate(ranked, "sum(letters)")).alias(
        "share"
    )
    return ranked.select("reason_prefix", "letters", share, "rank_no")


def dlq_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all dead letters by the gate named in their failure reason."""
    return rank_reasons(tables.dead_letters(spark, data_dir))


def count_reasons_by_hour(dead_letters: DataFrame) -> DataFrame:
    """Compute the dead-letter count, rate and hourly share per arrival hour and reason prefix."""
    hour = aliased_columns(hour_start=clock.period_start("arrived_at", HOUR_MS))
    counts = dead_letters.groupBy(*hour, "reason_prefix").agg(
        *aliased_columns(letters="count(*)")
    )
    hourly_totals = counts.groupBy("hour_start").agg(
        *aliased_columns(total="sum(letters)")
    )
    return counts.join(hourly_totals, "hour_start").selectExpr(
        "* EXCEPT (total)",
        f"letters / {HOUR_MS // SECOND_MS} AS per_second",
        "letters / total AS share",
    )


def dlq_reason_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rate and share of each dead-letter reason."""
    return count_reasons_by_hour(tables.dead_letters(spark, data_dir))


def get_latest_dead_letters(messages: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the latest `size` parseable dead letters by arrival time."""
    return (
        read_dead_letters(messages).orderBy(_ARRIVAL_ORDER, ascending=False).limit(size)
    )


def dlq_latest_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the latest parseable dead letters, ranked newest first."""
    newest_first = ", ".join(f"{column} DESC" for column in _ARRIVAL_ORDER)
    messages = tables.read_table(spark, data_dir, DEAD_LETTER_TOPIC)
    return get_latest_dead_letters(messages, size).selectExpr(
        f"row_number() OVER (ORDER BY {newest_first}) AS rank_no",
        *POSITION_COLUMNS,
        "arrived_at",
        "event",
        "reason",
        "failed_at_text",
    )


def sample_per_reason(
    dead_letters: DataFrame, size: int = SAMPLE_SIZE_PER_REASON
) -> DataFrame:
    """Sample up to `size` dead letters per reason prefix, weighted by inverse sampling fraction.

    Rows are selected by a hash of their topic position, so the sample is unbiased and deterministic.
    """
    reasons = materialize(
        dead_letters.select(*POSITION_COLUMNS, "reason_prefix", "reason")
    )
    position_hash = f"sha2(concat_ws(':', {', '.join(POSITION_COLUMNS)}), 256)"
    return (
        top_per_group(reasons, ["reason_prefix"], position_hash, size)
        .join(count_reasons(reasons), "reason_prefix")
        .selectExpr(*reasons.columns, f"letters / least(letters, {size}) AS weight")
    )


def dlq_stratified_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE_PER_REASON
) -> DataFrame:
    """Sample dead letters, stratified by reason prefix so that rare reasons are represented."""
    return sample_per_reason(tables.dead_letters(spark, data_dir), size)
