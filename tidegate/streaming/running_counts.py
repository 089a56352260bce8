"""Window counts upserted into keyed tables, including all late and out-of-order valid events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.defaults import HOUR_MS, WATERMARK_DELAY_MS, WINDOW_MS
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.operators import windows
from tidegate.operators.records import verdicts
from tidegate.session import cached
from tidegate.sources.snapshot_table import BatchId, SnapshotTable
from tidegate.sources.storage import resolve_output_folder
from tidegate.streaming import runtime
from tidegate.streaming.period_state import PeriodState

BACKLOG_BATCHES = 3

# Each HLL sketch has 2^13 registers: 8 KiB at most, for a standard error of 1.2%.
_SKETCH_BITS = 13

# Counts and state are partitioned by window hour, so a batch only touches the hours it contains.
_PERIOD: Sql = f"window_ms div {HOUR_MS} AS period"
_GROUP_KEY = (*windows.GROUP_KEY, "period")
_DISTINCT_USER_KEY = [*_GROUP_KEY, "user_key"]


class ExactCounts:
    """An incrementally updated table of event counts and exact distinct users per window and key.

    `events` comes from `select_countable_events`. `measures` maps additional event columns to
    their aggregate functions. The state holds the distinct users seen in each group.
    """

    def __init__(
        self, events: DataFrame, path: str, measures: Mapping[str, str]
    ) -> None:
        measure_exprs = {
            name: f"{function}({name})" for name, function in measures.items()
        }
        self._per_user = aliased_columns(event_count="count(*)", **measure_exprs)
        self._totals = aliased_columns(
            event_count="sum(event_count)",
            unique_users="sum(unique_users)",
            **measure_exprs,
        )
        self._path = path
        self.members = PeriodState(
            events.selectExpr("*", _PERIOD).select(_DISTINCT_USER_KEY), f"{path}_users"
        )

    def add(self, events: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch's counts. User state is saved last, so a replay finds the same new users."""
        if self.members.table.has_batch(batch_id):
            return
        user_totals = (
            events.selectExpr("*", _PERIOD)
            .groupBy(_DISTINCT_USER_KEY)
            .agg(*self._per_user)
        )
        with cached(user_totals):
            known_users = self.members.of_periods(user_totals).selectExpr(
                "*", "true AS is_known"
            )
            is_new = "bigint(user_key IS NOT NULL AND is_known IS NULL) AS unique_users"
            with cached(
                user_totals.join(known_users, _DISTINCT_USER_KEY, "left").selectExpr(
                    "*", is_new
                )
            ) as flagged_df:
                updates = flagged_df.groupBy(*_GROUP_KEY).agg(*self._totals)
                _merge_into(self._path, updates, self._totals, batch_id)
                self.members.add(
                    flagged_df.where("unique_users = 1").select(_DISTINCT_USER_KEY),
                    batch_id,
                )


def read_counts(spark: SparkSession, path: str, measures: str) -> DataFrame:
    """Read a counts table and add window timestamps. `measures` is the DDL for its extra columns."""
    table = SnapshotTable(spark, path)
    key_schema = (
        "window_ms bigint, event_type string, country_code string, period bigint"
    )
    table.create_if_absent(f"{key_schema}, event_count bigint, {measures}", ["period"])
    return windows.with_window_times(table.read()).drop("period", "event_date")


def start_exact_counts(
    validated_df: DataFrame,
    output: str,
    batches: int = 1,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Upsert exact counts into `window_counts`, splitting each micro-batch into `batches` steps.

    Steps cover equal arrival-time ranges, oldest first, so a large backlog appears incrementally.
    """
    is_late = f"now_ms >= {windows.WINDOW_START_MS} + {WINDOW_MS + WATERMARK_DELAY_MS}"
    events = windows.select_countable_events(
        verdicts(validated_df),
        "now_ms",
        f"bigint({is_late}) AS late_count",
        "arrived_at AS last_arrived_at",
    )
    measures = {"late_count": "sum", "last_arrived_at": "max"}
    counts = ExactCounts(events, f"{output}/window_counts", measures)

    def upsert_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            min_ms, max_ms = batch_df.selectExpr("min(now_ms)", "max(now_ms)").first()
            for step in range(0 if min_ms is None else batches):
                step_filter = f"(now_ms - {min_ms}) * {batches} div {max_ms - min_ms + 1} = {step}"
                counts.add(
                    batch_df.where(step_filter),
                    batch_id._replace(number=batch_id.number * batches + step),
                )

    checkpoint = f"{output}/checkpoints/window_counts"
    writer = runtime.build_foreach_batch_writer(events, upsert_counts)
    return runtime.start_query(
        validated_df.sparkSession, writer, checkpoint, interval_seconds
    )


def stream_window_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream the topic in arrival order, upsert into `window_counts`, and return that table."""
    output = resolve_output_folder(spark, "stream_window_upsert", output)
    validated_df = runtime.read_validated_stream(spark, data_dir, in_steps=True)
    runtime.await_queries(start_exact_counts(validated_df, output, batches))
    measures = "unique_users bigint, late_count bigint, last_arrived_at timestamp_ntz"
    return read_counts(spark, f"{output}/window_counts", measures)


def start_estimated_counts(
    validated_df: DataFrame, output: str, interval_seconds: float | None = None
) -> StreamingQuery:
    """Upsert counts into `estimated_counts`. A group's only state is its `users` HLL sketch."""
    batch_aggs = aliased_columns(
        event_count="count(*)", users=f"hll_sketch_agg(user_key, {_SKETCH_BITS})"
    )
    merge_aggs = aliased_columns(
        event_count="sum(event_count)", users="hll_union_agg(users)"
    )

    def upsert_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        updates = (
            batch_df.selectExpr("*", _PERIOD).groupBy(*_GROUP_KEY).agg(*batch_aggs)
        )
        _merge_into(f"{output}/estimated_counts", updates, merge_aggs, batch_id)

    writer = runtime.build_foreach_batch_writer(
        windows.select_countable_events(verdicts(validated_df)), upsert_counts
    )
    checkpoint = f"{output}/checkpoints/estimated_counts"
    return runtime.start_query(
        validated_df.sparkSession, writer, checkpoint, interval_seconds
    )


def approx_window_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into five-minute counts with estimated distinct users, and return them."""
    output = resolve_output_folder(spark, "approx_window_users", output)
    validated_df = runtime.read_validated_stream(spark, data_dir, in_steps=True)
    runtime.await_queries(start_estimated_counts(validated_df, output))
    return read_counts(spark, f"{output}/estimated_counts", "users binary").selectExpr(
        *windows.WINDOW_KEY, "event_count", "hll_sketch_estimate(users) AS approx_users"
    )


def _merge_into(
    path: str, updates: DataFrame, merge_aggs: list[Column], batch_id: BatchId
) -> None:
    def merge(existing_df: DataFrame) -> DataFrame:
        return updates.unionByName(existing_df).groupBy(*_GROUP_KEY).agg(*merge_aggs)

    SnapshotTable.like(updates, path, ["period"]).rewrite_matching(
        updates, _GROUP_KEY, merge, batch_id
    )
