"""Audits of late events dropped by the watermark.

The freshness gate accepts events up to a day old, but a window closes two minutes after its end, so
an event can pass validation and still not be counted. These audits measure that data loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS, MAX_LEAD_MS, SECOND_MS, WATERMARK_DELAY_MS
from tidegate.functions import clock
from tidegate.functions.columns import MERGE_GROUP, aliased_columns
from tidegate.operators.gates import READABLE
from tidegate.operators.lateness import is_dropped, overdue_ms, with_max_event_time
from tidegate.operators.parsing import unvalidated_time_ms
from tidegate.operators.windows import WINDOW_START_MS
from tidegate.schemas import POSITION_COLUMNS
from tidegate.sources import tables
from tidegate.sources.storage import materialize

CANDIDATE_DELAYS_SECONDS = (0, 30, 120, 600, 3600, 21600, 86400)
QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)

# A KLL sketch of this size takes under a megabyte, with a rank error of at most about 1 in 10,000.
_SKETCH_SIZE = 2**15

# Only valid messages advance the watermark.
_VALID_TIME = "if(passed, timestamp_ms, NULL) AS timestamp_ms"


def audit_late_events(
    validated_df: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Count valid, late (behind the watermark) and dropped messages per event type and country."""
    return (
        _valid_with_max_event_time(validated_df)
        .selectExpr("*", f"newest_ms - {delay_ms} - timestamp_ms AS behind_ms")
        .groupBy("event_type", "country_code")
        .agg(
            *aliased_columns(
                valid="count(*)",
                behind="count_if(behind_ms > 0)",
                dropped=f"count_if({is_dropped(delay_ms=delay_ms)})",
                max_behind_ms="max(behind_ms) FILTER (WHERE behind_ms > 0)",
            )
        )
    )


def late_event_audit(
    spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Report counts of events that pass validation but would be dropped by the watermark."""
    return audit_late_events(tables.judged_messages(spark, data_dir), delay_ms)


def reconcile(validated_df: DataFrame) -> DataFrame:
    """Count messages per partition and hour by outcome: unparsed, rejected, dropped or counted."""
    messages_df = materialize(
        validated_df.selectExpr(
            *POSITION_COLUMNS, "arrived_at", "gate", "passed", _VALID_TIME
        )
    )
    is_counted = f"passed AND NOT {is_dropped()}"
    return (
        with_max_event_time(messages_df)
        .groupBy(
            "partition_id",
            *aliased_columns(hour_start=clock.period_start("arrived_at", HOUR_MS)),
        )
        .agg(
            *aliased_columns(
                messages="count(*)",
                unparsed=f"count_if(gate = '{READABLE.name}')",
                gate_rejected=f"count_if(NOT passed AND gate != '{READABLE.name}')",
                dropped_late=f"count_if({is_dropped()})",
                counted=f"count_if({is_counted})",
                loss_share=f"count_if(NOT ({is_counted})) / count(*)",
                first_offset="min(msg_offset)",
                last_offset="max(msg_offset)",
            )
        )
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcomes of all messages in the main topic."""
    return reconcile(tables.judged_messages(spark, data_dir))


def sweep_delays(
    validated_df: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Count the messages and groups that each watermark delay would drop, in a single pass."""
    dropped_aggs = {
        f"dropped_{delay}": f"count_if(overdue_ms >= {delay * SECOND_MS})"
        for delay in delays_seconds
    }
    group_counts_df = (
        _valid_with_max_event_time(validated_df)
        .selectExpr("*", f"{overdue_ms()} AS overdue_ms")
        .groupBy(
            *aliased_columns(window_ms=WINDOW_START_MS), "event_type", "country_code"
        )
        .agg(*aliased_columns(messages="count(*)", **dropped_aggs))
    )
    delay_structs = ", ".join(
        f"""struct(
            {delay} AS delay_seconds,
            coalesce(sum(dropped_{delay}), 0) AS dropped,
            coalesce(sum(dropped_{delay}) / sum(messages), 0) AS dropped_share,
            count_if(dropped_{delay} > 0) AS groups_affected,
            count_if(dropped_{delay} = messages) AS groups_lost)"""
        for delay in delays_seconds
    )
    return group_counts_df.selectExpr(f"array({delay_structs}) AS delays").selectExpr(
        "inline(delays)"
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss across candidate watermark delays."""
    return sweep_delays(tables.judged_messages(spark, data_dir))


def audit_watermark_poisoning(validated_df: DataFrame) -> DataFrame:
    """Count valid messages dropped per partition when watermarking after vs. before validation."""
    messages_df = materialize(
        validated_df.selectExpr(
            *POSITION_COLUMNS,
            _VALID_TIME,
            f"{unvalidated_time_ms()} AS claimed_ms",
            "now_ms",
        )
    )
    is_future_dated = f"claimed_ms > now_ms + {MAX_LEAD_MS}"
    return (
        with_max_event_time(
            messages_df, newest_valid="timestamp_ms", newest_claimed="claimed_ms"
        )
        .groupBy("partition_id")
        .agg(
            *aliased_columns(
                valid="count(timestamp_ms)",
                dropped_gated=f"count_if({is_dropped('newest_valid')})",
                dropped_ungated=f"count_if({is_dropped('newest_claimed')})",
                first_poison_offset=f"min(msg_offset) FILTER (WHERE {is_future_dated})",
            )
        )
    )


def watermark_poison_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events that would be dropped if future-dated messages advanced the watermark."""
    return audit_watermark_poisoning(tables.judged_messages(spark, data_dir))


def estimate_lateness(
    validated_df: DataFrame, quantiles_per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Estimate valid messages' lag quantiles per device type by merging bounded KLL sketches."""
    probabilities = ", ".join(f"{quantile / 1000}D" for quantile in quantiles_per_mille)
    merged_sketch_expr = f"kll_merge_agg_bigint(sketch, {_SKETCH_SIZE})"
    lags_expr = (
        f"kll_sketch_get_quantile_bigint({merged_sketch_expr}, array({probabilities}))"
    )
    quantile_pairs_expr = (
        f"arrays_zip(array({', '.join(map(str, quantiles_per_mille))}), lags)"
    )
    return (
        validated_df.where("passed")
        .selectExpr("device_type", "now_ms - timestamp_ms AS lag_ms", MERGE_GROUP)
        .groupBy("device_type", "merge_group")
        .agg(
            *aliased_columns(
                n="count(*)", sketch=f"kll_sketch_agg_bigint(lag_ms, {_SKETCH_SIZE})"
            )
        )
        .groupBy("device_type")
        .agg(*aliased_columns(messages="sum(n)", lags=lags_expr))
        .selectExpr("*", f"inline({quantile_pairs_expr}) AS (per_mille, lag_ms)")
        .selectExpr("device_type", "per_mille", "messages", "lag_ms")
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how late valid events arrive per device type, to help tune the watermark delay."""
    return estimate_lateness(tables.judged_messages(spark, data_dir))


def _valid_with_max_event_time(validated_df: DataFrame) -> DataFrame:
    valid_df = validated_df.where("passed").select(
        *POSITION_COLUMNS, "timestamp_ms", "event_type", "country_code"
    )
    return with_max_event_time(materialize(valid_df))
