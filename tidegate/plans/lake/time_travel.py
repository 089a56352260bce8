"""Time travel reads of the aggregate tables and diffs against their latest snapshots."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.defaults import DAY_MS
from tidegate.functions import clock
from tidegate.functions.columns import aliased_columns
from tidegate.functions.sql_text import Sql
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import top_per_group
from tidegate.schemas import AGGREGATE_COLUMNS
from tidegate.sources.lake import COMMIT_ORDER, Lake, is_live, get_latest_snapshots
from tidegate.sources.reports import write_report
from tidegate.sources.snapshot_table import UnknownSnapshotError
from tidegate.sources.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

DEFAULT_LOOK_BACK_MS = 3 * DAY_MS
REPORTED_SNAPSHOTS = 5
REPORTED_TYPES = 5


def resolve_snapshots(
    lake: Lake, as_of: datetime | None = None, snapshot_id: int | None = None
) -> DataFrame:
    """Look up a snapshot by ID, or each table's latest at `as_of` (default: three days ago)."""
    if snapshot_id is not None:
        if as_of is not None:
            raise ValueError("give either an as-of time or a snapshot id, not both")
        snapshot = lake.snapshots.where(F.col("snapshot_id") == snapshot_id)
        if snapshot.isEmpty():
            raise UnknownSnapshotError(f"no table has a snapshot {snapshot_id}")
        return snapshot
    look_back = F.expr(clock.interval(DEFAULT_LOOK_BACK_MS))
    cutoff = F.expr(clock.timestamp_literal(as_of)) if as_of else lake.now() - look_back
    return get_latest_snapshots(lake.snapshots.where(F.col("committed_at") <= cutoff))


def table_as_of_read(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Read every table as of a timestamp, or one table at a given snapshot."""
    lake = Lake.in_folder(spark, data_dir)
    files = lake.files_at(resolve_snapshots(lake, as_of, snapshot_id))
    files = materialize(files.select("file_id", "table_id", "snapshot_id"))
    # Collect the file ID bounds as literals to enable predicate pushdown and data skipping.
    min_file_id, max_file_id = files.selectExpr("min(file_id)", "max(file_id)").first()
    rows = lake.rows.where(F.col("file_id").between(min_file_id, max_file_id)).join(
        files, "file_id"
    )
    return rows.selectExpr("table_id", "snapshot_id", *AGGREGATE_COLUMNS)


def diff_snapshots(lake: Lake, base_snapshots: DataFrame) -> DataFrame:
    """Compute the net row inserts and deletes from `base_snapshots` to the latest snapshots.

    Files live in both snapshots are skipped, and rows only rewritten by compaction cancel out.
    """
    snapshot_ranges = lake.latest_snapshots().join(
        base_snapshots.selectExpr("table_id", "seq_no AS earlier_seq"),
        "table_id",
        "left",
    )
    weight = f"int({is_live()}) - int({is_live('earlier_seq')})"
    files = join_summary(lake.files, snapshot_ranges, "table_id")
    files = files.select("file_id", "table_id", *aliased_columns(weight=weight))
    return (
        lake.rows.join(files.where("weight != 0"), "file_id")
        .groupBy("table_id", *AGGREGATE_COLUMNS)
        .agg(*aliased_columns(net="sum(weight)"))
        .where("net != 0")
        .selectExpr(
            "table_id",
            "if(net > 0, 'insert', 'delete') AS change_type",
            "abs(net) AS copies",
            *AGGREGATE_COLUMNS,
        )
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each table's net changes since `as_of` (default: three days ago)."""
    lake = Lake.in_folder(spark, data_dir)
    return diff_snapshots(lake, resolve_snapshots(lake, as_of))


def build_report_lines(lake: Lake) -> DataFrame:
    """Build three sections per table: recent snapshots, last two row counts and top event types."""
    newest_first = ", ".join(f"{column} DESC" for column in COMMIT_ORDER.order)
    recent_snapshots = materialize(
        top_per_group(lake.snapshots, ["table_id"], newest_first, REPORTED_SNAPSHOTS)
    )
    snapshot_lines = recent_snapshots.selectExpr(
        "table_id",
        "'snapshots' AS section",
        "row_number() OVER (PARTITION BY table_id ORDER BY rank_no DESC) AS line_no",
        "coalesce(operation, '?') AS label",
        "bigint(NULL) AS amount",
        "snapshot_id",
        "committed_at",
    )
    count_lines = _row_count_lines(lake, recent_snapshots).unionByName(
        _top_type_lines(lake, recent_snapshots)
    )
    return snapshot_lines.unionByName(count_lines, allowMissingColumns=True)


def write_time_travel_report(lake: Lake, output: str) -> DataFrame:
    """Write the report as text under `time_travel_reports`, and return its lines."""
    lines = materialize(build_report_lines(lake))
    snapshot_expr = (
        "format_string('%20d  %-23s  %s', snapshot_id, string(committed_at), label)"
    )
    count_expr = "format_string(if(label = 'delta', '%-12s %+,14d', '%-12s %,14d'), label, amount)"
    table_sections = lines.groupBy("table_id").agg(
        *aliased_columns(
            has_past="count_if(section = 'snapshots') > 1",
            snapshots=_section_text("snapshots", "Last snapshots", snapshot_expr),
            row_counts=_section_text("row_counts", "Row counts", count_expr),
            top_types=_section_text("top_types", "Top event types", count_expr),
        )
    )
    if num_without_history := table_sections.where("NOT has_past").count():
        log.warning(
            "%d table(s) have fewer than two snapshots to compare", num_without_history
        )
    warning_expr = "if(has_past, NULL, '  Warning: fewer than two snapshots')"
    report_parts = (
        f"'Table ' || table_id, {warning_expr}, snapshots, row_counts, top_types"
    )
    report_expr = f"concat_ws('\\n', {report_parts}, '')"
    write_report(
        table_sections, report_expr, ["table_id"], f"{output}/time_travel_reports"
    )
    return lines


def time_travel_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each aggregate table's recent snapshots, latest row count delta and top event types."""
    output = resolve_output_folder(spark, "time_travel_report", output)
    return write_time_travel_report(Lake.in_folder(spark, data_dir), output)


def _row_count_lines(lake: Lake, recent_snapshots: DataFrame) -> DataFrame:
    last_two = recent_snapshots.where("rank_no <= 2").selectExpr(
        "table_id", "rank_no", "seq_no"
    )
    live_files = lake.files.join(last_two, "table_id").where(is_live())
    unpivot_expr = "stack(3, 1, 'latest', latest, 2, 'previous', previous, 3, 'delta', latest - previous)"
    return (
        live_files.join(lake.rows_per_file(), "file_id")
        .select("table_id", "rank_no", "row_count")
        .union(last_two.selectExpr("table_id", "rank_no", "0L"))
        .groupBy("table_id")
        .agg(
            *aliased_columns(
                latest="sum(row_count) FILTER (WHERE rank_no = 1)",
                previous="sum(row_count) FILTER (WHERE rank_no = 2)",
            )
        )
        .selectExpr(
            "table_id",
            "'row_counts' AS section",
            f"{unpivot_expr} AS (line_no, label, amount)",
        )
        .where("amount IS NOT NULL")
    )


def _top_type_lines(lake: Lake, recent_snapshots: DataFrame) -> DataFrame:
    totals = (
        lake.rows_at(recent_snapshots.where("rank_no = 1"))
        .where("event_type IS NOT NULL")
        .groupBy("table_id", *aliased_columns(label="event_type"))
        .agg(*aliased_columns(amount="coalesce(sum(event_count), 0)"))
    )
    return top_per_group(
        totals, ["table_id"], "amount DESC, label", REPORTED_TYPES
    ).selectExpr(
        "table_id", "'top_types' AS section", "rank_no AS line_no", "label", "amount"
    )


def _section_text(section: str, title: str, line_expr: Sql) -> Sql:
    """Build a SQL aggregate that renders a section's title and its lines (at most five)."""
    numbered_lines = f"collect_list(struct(line_no, {line_expr} AS text)) FILTER (WHERE section = '{section}')"
    return f"concat_ws('\\n    ', '  {title}', array_sort({numbered_lines}).text)"
