"""Reconciliation of stored five-minute counts against counts recomputed from retained messages."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import WATERMARK_DELAY_MS, WINDOW_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators import windows
from tidegate.operators.gates import validate_messages
from tidegate.operators.joins import join_summary
from tidegate.operators.records import verdicts
from tidegate.sources.storage import materialize
from tidegate.sources.tables import read_table


def reconcile_counts(messages_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a reconciliation `status` for each site, window and key present in either input.

    A window that is not stored is `open` rather than `missing` until the site's watermark has
    passed it. The inputs are unioned and grouped, so null keys match and heavily duplicated stored
    keys are partially aggregated before the shuffle.
    """
    validated_df = verdicts(validate_messages(messages_df), "site_id")
    recomputed_df = materialize(
        windows.select_countable_events(validated_df, "site_id", "timestamp_ms")
        .groupBy("site_id", *windows.GROUP_KEY, "user_key")
        .agg(*aliased_columns(events="count(*)", newest_ms="max(timestamp_ms)"))
        .groupBy("site_id", *windows.GROUP_KEY)
        .agg(
            *aliased_columns(
                events="sum(events)",
                users="count(user_key)",
                newest_ms="max(newest_ms)",
            )
        )
    )
    watermarks_df = recomputed_df.groupBy("site_id").agg(
        *aliased_columns(watermark_ms=f"max(newest_ms) - {WATERMARK_DELAY_MS}")
    )
    source_df = join_summary(recomputed_df, watermarks_df, "site_id").selectExpr(
        "*",
        f"{clock.from_epoch_millis('window_ms')} AS window_start",
        f"window_ms + {WINDOW_MS} > watermark_ms AS is_open",
    )
    status_expr = """CASE
        WHEN source_events IS NULL THEN 'unexpected'
        WHEN stored_rows = 0 THEN if(is_open, 'open', 'missing')
        WHEN stored_rows > 1 THEN 'duplicated'
        WHEN source_events != stored_events OR source_users != stored_users THEN 'mismatch'
        ELSE 'match' END"""
    return (
        stored_df.fillna(0, ["event_count", "unique_users"])
        .unionByName(source_df, allowMissingColumns=True)
        .groupBy("site_id", *windows.WINDOW_KEY)
        .agg(
            *aliased_columns(
                source_events="max(events)",
                source_users="max(users)",
                stored_rows="count(event_count)",
                stored_events="sum(event_count)",
                stored_users="max(unique_users)",
                is_open="max(is_open)",
            )
        )
        .selectExpr("* EXCEPT (is_open)", f"{status_expr} AS status")
    )


def aggregate_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's stored window counts with counts recomputed from its messages."""
    messages_df = read_table(spark, data_dir, "site_events")
    return reconcile_counts(
        messages_df, read_table(spark, data_dir, "site_window_counts")
    )
