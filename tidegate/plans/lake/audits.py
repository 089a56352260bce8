"""Rollups and data quality audits of the aggregate tables' current contents."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.defaults import HOUR_MS, MAX_SNAPSHOT_AGE_MS, SECOND_MS, WINDOW_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.operators.job_state import RUNNING
from tidegate.operators.ordered import with_previous_row
from tidegate.operators.windows import WINDOW_KEY
from tidegate.schemas import AGGREGATE_COLUMNS
from tidegate.sources.lake import COMMIT_ORDER, Lake
from tidegate.sources.storage import materialize
from tidegate.sources.tables import read_table

_WINDOW = clock.interval(WINDOW_MS)

# Predicates matching invalid streaming job output. A comparison with null is not a violation.
ROW_RULES = {
    "with_nulls": " OR ".join(f"{column} IS NULL" for column in AGGREGATE_COLUMNS),
    "misaligned": f"NOT {clock.is_aligned('window_start', WINDOW_MS)}",
    "wrong_length": f"window_end - window_start != {_WINDOW}",
    "wrong_date": "event_date != date(window_start)",
    "bad_counts": "event_count < 1 OR unique_users < 0 OR unique_users > event_count",
    "premature": "processed_at < window_end",
}


def roll_up_days(aggregates: DataFrame) -> DataFrame:
    """Compute totals, the peak window and distinct user bounds per table, day and event type.

    Distinct counts are not additive: their maximum is a lower bound and their sum an upper bound.
    """
    day_keys = ["table_id", "event_date", "event_type"]
    window_keys = [*day_keys, "window_start"]
    country_keys = [*day_keys, "country_code"]
    subtotals = (
        aggregates.where("event_type IS NOT NULL AND event_date IS NOT NULL")
        .groupingSets([window_keys, country_keys], *window_keys, "country_code")
        .agg(
            *aliased_columns(
                is_window="grouping(window_start) = 0",
                events="sum(coalesce(event_count, 0))",
                most_users="max(coalesce(unique_users, 0))",
                all_users="sum(coalesce(unique_users, 0))",
            )
        )
    )
    peak = "min(struct(-events, window_start, events)) FILTER (WHERE window_start IS NOT NULL)"
    return subtotals.groupBy(*day_keys).agg(
        *aliased_columns(
            event_total="sum(events) FILTER (WHERE is_window)",
            countries="count(country_code)",
            users_at_least="max(most_users)",
            users_at_most="sum(all_users) FILTER (WHERE is_window)",
            peak_window=f"({peak}).window_start",
            peak_events=f"({peak}).events",
        )
    )


def aggregate_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored five-minute aggregates to daily totals."""
    return roll_up_days(Lake.in_folder(spark, data_dir).current_rows())


def audit_rows(lake: Lake) -> DataFrame:
    """Count each table's current rows that violate each rule or duplicate another row's key."""
    count_exprs = {"row_count": "count(*)"} | {
        rule: f"count_if({predicate})" for rule, predicate in ROW_RULES.items()
    }
    audit_counts = (
        lake.current_rows()
        .groupBy("table_id", *WINDOW_KEY)
        .agg(*aliased_columns(**count_exprs))
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in count_exprs},
                surplus_rows="sum(row_count - 1)",
            )
        )
    )
    return (
        lake.snapshots.select("table_id")
        .distinct()
        .join(audit_counts, "table_id", "left")
        .fillna(0)
    )


def aggregate_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every aggregate table's current rows against the streaming job's invariants."""
    return audit_rows(Lake.in_folder(spark, data_dir))


def find_window_gaps(aggregates: DataFrame) -> DataFrame:
    """Find gaps between each table's stored windows.

    Only distinct, aligned windows are sorted: at most 288 per table per day, regardless of volume.
    """
    previous_start = (
        "lag(window_start) OVER (PARTITION BY table_id ORDER BY window_start)"
    )
    return (
        aggregates.where(clock.is_aligned("window_start", WINDOW_MS))
        .selectExpr("table_id", "window_start")
        .distinct()
        .selectExpr(
            "table_id",
            f"{previous_start} + {_WINDOW} AS gap_start",
            "window_start AS gap_end",
        )
        .where("gap_start < gap_end")
        .selectExpr("*", f"(gap_end - gap_start) div {_WINDOW} AS missing_windows")
    )


def window_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the windows missing from each aggregate table as backfill candidates."""
    return find_window_gaps(Lake.in_folder(spark, data_dir).current_rows())


def find_stalls(
    lake: Lake, polls: DataFrame, max_gap_ms: int = MAX_SNAPSHOT_AGE_MS
) -> DataFrame:
    """Find each table's commit gaps longer than `max_gap_ms` and count the job polls in each."""
    stalls = materialize(
        with_previous_row(lake.snapshots, COMMIT_ORDER.reversed(), "next")
        .withColumn("now", lake.now())
        .selectExpr(
            "snapshot_id",
            "table_id",
            "committed_at AS stalled_from",
            "coalesce(next.committed_at, now) AS stalled_until",
            f"{clock.elapsed('stalled_from', 'stalled_until', HOUR_MS)} AS stall_hours",
            "next IS NULL AS ongoing",
        )
        .where(f"stalled_until - stalled_from > {clock.interval(max_gap_ms)}")
    )
    # Bin the range join by day. Stalls are long and never overlap, so each poll matches only a few.
    stall_days = stalls.selectExpr(
        "*", "explode(sequence(date(stalled_from), date(stalled_until))) AS day"
    )
    poll_counts = (
        polls.distinct()
        .selectExpr("*", "date(polled_at) AS day")
        .join(stall_days, ["table_id", "day"])
        .where("stalled_from < polled_at AND polled_at < stalled_until")
        .groupBy("snapshot_id")
        .agg(
            *aliased_columns(
                polls="count(*)", running_polls=f"count_if(job_state = '{RUNNING}')"
            )
        )
    )
    return stalls.join(poll_counts, "snapshot_id", "left").fillna(
        0, ["polls", "running_polls"]
    )


def commit_stall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's commit stalls and whether its job was reported as running during them."""
    return find_stalls(
        Lake.in_folder(spark, data_dir), read_table(spark, data_dir, "job_polls")
    )


def measure_publish_delay(
    lake: Lake, max_delay_ms: int = MAX_SNAPSHOT_AGE_MS
) -> DataFrame:
    """Summarize the delay from each window's end to its first commit, per table and day.

    Only the first commit counts, so compactions and duplicate rows have no effect. If that
    commit has expired, the window's delay is unknown and excluded from the delay metrics.
    """
    commits = lake.snapshots.selectExpr(
        "table_id", "seq_no AS added_seq", "committed_at"
    )
    delay_seconds = clock.elapsed("window_end", "committed_at", SECOND_MS)
    return (
        lake.rows.where("window_end IS NOT NULL")
        .join(lake.files.select("file_id", "table_id", "added_seq"), "file_id")
        .groupBy("table_id", "window_end")
        .agg(*aliased_columns(added_seq="min(added_seq)"))
        .join(commits, ["table_id", "added_seq"], "left")
        .groupBy(
            "table_id", *aliased_columns(event_date=f"date(window_end - {_WINDOW})")
        )
        .agg(
            *aliased_columns(
                windows="count(*)",
                unknown_windows="count_if(committed_at IS NULL)",
                overdue_windows=f"count_if({delay_seconds} > {max_delay_ms / SECOND_MS}D)",
                mean_delay_seconds=f"avg({delay_seconds})",
                max_delay_seconds=f"max({delay_seconds})",
            )
        )
    )


def window_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each aggregate table's latency from window end to availability for readers."""
    return measure_publish_delay(Lake.in_folder(spark, data_dir))
