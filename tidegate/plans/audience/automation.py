"""Detection of high-volume senders and bot traffic, whose events pass all validation gates."""

import math

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS
from tidegate.functions.columns import MERGE_GROUP, aliased_columns, global_aggregate
from tidegate.functions.sql_text import Sql
from tidegate.schemas import EVENT_TYPES, MAIN_TOPIC
from tidegate.sources.storage import materialize
from tidegate.sources.tables import read_valid_events, read_table

HEAVY_HITTER_SHARE = 0.0015

AUTOMATION_THRESHOLD = 0.6

# Event count at which shrinkage reduces a user's score to half the mean of the three signals.
_SHRINKAGE_EVENTS = 10


def find_heavy_hitters(
    messages: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find keys estimated to account for at least `min_share` of keyed messages, in one pass.

    Each task keeps a fixed-size frequent-items sketch regardless of key cardinality. The sketch is
    sized to keep the estimation error below `min_share / 3` of the message count.
    """
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        messages.where("msg_key IS NOT NULL")
        .selectExpr("msg_key", MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                n="count(*)",
                summary=f"approx_top_k_accumulate(msg_key, {max_items_tracked})",
            )
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {top_k})"
    # Group by a constant so Spark never tries to merge an empty task's sketch, which would fail.
    return (
        sketches.groupBy(*aliased_columns(everything="true"))
        .agg(*aliased_columns(keyed_messages="sum(n)", top=top_k_expr))
        .selectExpr("inline(top) AS (msg_key, approx_messages)", "keyed_messages")
        .where(f"approx_messages >= {min_share}D * keyed_messages")
    )


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find high-volume senders on the main topic using approximate counts."""
    return find_heavy_hitters(read_table(spark, data_dir, MAIN_TOPIC), min_share)


def profile_users(events: DataFrame) -> DataFrame:
    """Count each user's active hours and events: in total, by type and by hour of day."""
    type_count_exprs = {
        f"type_{event_type}": f"count_if(event_type = '{event_type}')"
        for event_type in EVENT_TYPES
    }
    hour_count_exprs = ", ".join(
        f"sum(if(pmod(hour, 24) = {hour}, events, 0))" for hour in range(24)
    )
    return (
        events.groupBy("user_id", *aliased_columns(hour=f"timestamp_ms div {HOUR_MS}"))
        .agg(*aliased_columns(events="count(*)", **type_count_exprs))
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                event_count="sum(events)",
                active_hours="count(*)",
                by_hour=f"array({hour_count_exprs})",
                by_type=f"array({', '.join(f'sum({column})' for column in type_count_exprs)})",
            )
        )
    )


def score_automation(
    events: DataFrame, threshold: float = AUTOMATION_THRESHOLD
) -> DataFrame:
    """Compute each user's automation score in [0, 1] from three signals, each also in [0, 1].

    - `pace_score`: how far their active hour count exceeds the median user's.
    - `hours_score`: how uniform their activity is across the day, since humans stop to sleep.
    - `mix_score`: how much less diverse their event types are than the population baseline.

    `score` is the mean of the signals, shrunk toward zero for users with few events.
    """
    user_profiles = materialize(profile_users(events))
    # Weight users equally so that high-volume senders cannot skew the baseline event type mix.
    avg_type_shares = ", ".join(
        f"avg(by_type[{index}] / event_count)" for index in range(len(EVENT_TYPES))
    )
    baseline_expr = f"struct(percentile_approx(active_hours, 0.5) AS hours, array({avg_type_shares}) AS mix)"
    shrinkage_factor = f"event_count / (event_count + {_SHRINKAGE_EVENTS})"
    return (
        user_profiles.withColumn(
            "typical", global_aggregate(user_profiles, baseline_expr)
        )
        .selectExpr(
            "user_id",
            "event_count",
            "active_hours",
            "greatest(1 - sqrt(typical.hours / active_hours), 0) AS pace_score",
            f"({_inverse_simpson_index('by_hour')} - 1) / 23 AS hours_score",
            f"greatest(1 - {_inverse_simpson_index('by_type')} / {_inverse_simpson_index('typical.mix')}, 0) AS mix_score",
        )
        .selectExpr(
            "*",
            f"{shrinkage_factor} * (pace_score + hours_score + mix_score) / 3 AS score",
        )
        .selectExpr("*", f"score >= {threshold}D AS automated")
    )


def automated_traffic_scores(
    spark: SparkSession, data_dir: str, threshold: float = AUTOMATION_THRESHOLD
) -> DataFrame:
    """Score each user for automation based on activity rate, hours of day and event type mix."""
    return score_automation(read_valid_events(spark, data_dir), threshold)


def _inverse_simpson_index(weights: Sql) -> Sql:
    """Build SQL for the inverse Simpson index of `weights`: the effective number of categories."""
    total = f"aggregate({weights}, 0D, (sum, weight) -> sum + weight)"
    sum_of_squares = f"aggregate({weights}, 0D, (sum, weight) -> sum + pow(weight, 2))"
    return f"(pow({total}, 2) / {sum_of_squares})"
