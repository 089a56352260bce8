"""Key-based merges. Each commits atomically as one snapshot, so it is never partially applied."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.columns import aliased_columns
from tidegate.operators import raw_events
from tidegate.operators.key_filter import build_key_filter, key_hash, split_by_filter
from tidegate.operators.windows import WINDOW_KEY
from tidegate.schemas import POSITION_COLUMNS, RAW_PARTITIONS, RAW_TABLE
from tidegate.sources import tables
from tidegate.sources.lake import Lake
from tidegate.sources.snapshot_table import SnapshotTable, save
from tidegate.sources.storage import materialize, resolve_output_folder

MERGE_KEY = ("table_id", *WINDOW_KEY)

# Deduplication keeps the window version that sorts highest on these columns. Nulls sort lowest.
_PRECEDENCE = "processed_at, added_seq, event_count, unique_users"

_REPORTED_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "timestamp_ms",
    "duration_ms",
    "ingested_at",
)


def merge_window_versions(lake: Lake, output: str) -> SnapshotTable:
    """Upsert each window's latest version into `merged_windows` if it supersedes any stored one.

    Rows with a null in the merge key are written to `quarantined_windows`.
    """
    files = lake.current_files().select("file_id", "table_id", "added_seq")
    rows = lake.rows.join(files, "file_id")
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in MERGE_KEY)
    save(rows.where(f"NOT ({has_key})"), f"{output}/quarantined_windows")

    latest_versions = (
        rows.where(has_key)
        .groupBy(*MERGE_KEY)
        .agg(
            *aliased_columns(winner=f"max(struct({_PRECEDENCE}))", versions="count(*)")
        )
        .selectExpr(
            *MERGE_KEY, "winner.*", "versions", "date(window_start) AS event_date"
        )
    )
    table = SnapshotTable.like(
        latest_versions, f"{output}/merged_windows", ["event_date"]
    )
    precedence = f"struct({_PRECEDENCE}, versions)"
    existing = table.read().selectExpr(*MERGE_KEY, f"{precedence} AS stored")
    upserts = latest_versions.join(existing, list(MERGE_KEY), "left").where(
        f"stored IS NULL OR {precedence} > stored"
    )
    table.upsert(upserts.drop("stored"), [*MERGE_KEY, "event_date"])
    return table


def aggregate_dedup_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the append-only aggregate rows into a table with one row per window and key."""
    output = resolve_output_folder(spark, "aggregate_dedup_merge", output)
    merged = merge_window_versions(Lake.in_folder(spark, data_dir), output).read()
    return merged.selectExpr(
        *MERGE_KEY, "event_count", "unique_users", "processed_at", "versions"
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Deduplicate loadable messages by event id, keeping the latest arrival."""
    columns = ", ".join(name for name in raw_events.RAW_COLUMNS if name != "event_id")
    latest = (
        f"max_by(struct({columns}), struct(ingested_at, {', '.join(POSITION_COLUMNS)}))"
    )
    return (
        events.groupBy("event_id")
        .agg(*aliased_columns(last=latest))
        .selectExpr("event_id", "last.*")
    )


def plan_merge(source: DataFrame, target: DataFrame) -> DataFrame:
    """Assign each source `event_id` an `action`: updated if it is in the target, else inserted."""
    return (
        source.selectExpr("event_id", "true AS in_source")
        .union(target.selectExpr("event_id", "false"))
        .groupBy("event_id")
        .agg(
            *aliased_columns(in_source="any(in_source)", in_target="any(NOT in_source)")
        )
        .where("in_source")
        .selectExpr("event_id", "if(in_target, 'updated', 'inserted') AS action")
    )


def build_conflicting_ids_filter(source: DataFrame, target: DataFrame) -> DataFrame:
    """Build a key filter of source event ids that are duplicated or already in the target."""
    hash_expr = f"{key_hash('event_id')} AS hash"
    return build_key_filter(
        source.selectExpr(hash_expr, "true AS in_source")
        .union(target.selectExpr(hash_expr, "false"))
        .groupBy("hash")
        .agg(*aliased_columns(is_contested="any(in_source) AND count(*) > 1"))
        .where("is_contested")
    )


def raw_events_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the topic's events into the event history by id and return each row's merge action.

    The merged table is stored under `output`. If it is empty, the stored history is the target.
    """
    output = resolve_output_folder(spark, "raw_events_merge", output)
    prepared = materialize(
        raw_events.prepare_load(tables.read_parsed_messages(spark, data_dir))
    )
    quarantined = raw_events.select_quarantined(prepared)
    SnapshotTable.like(quarantined, f"{output}/quarantined_events").upsert(
        quarantined, POSITION_COLUMNS
    )

    events = raw_events.select_loadable(prepared)
    path = f"{output}/{RAW_TABLE}"
    table = SnapshotTable.like(raw_events.as_raw_rows(events), path, RAW_PARTITIONS)
    is_first_merge = table.snapshot().snapshot_id == 0
    history = raw_events.with_ingested_day(tables.read_raw_events(spark, data_dir))
    target = history if is_first_merge else table.read()

    # Only rows that may conflict are shuffled by event id. The rest are written directly.
    conflict_filter = materialize(build_conflicting_ids_filter(events, target))
    source_candidates, unique_events = split_by_filter(
        events, "event_id", conflict_filter
    )
    # Materialize this side of the joins below so that Spark can split skewed join keys.
    actions = materialize(
        plan_merge(
            source_candidates, split_by_filter(target, "event_id", conflict_filter)[0]
        )
    )
    latest_events = materialize(
        get_latest_events(source_candidates).join(actions, "event_id")
    )
    replaced_folders = (
        None
        if is_first_merge
        else materialize(table.folders_with(actions, ["event_id"]))
    )
    rows_to_rewrite = target if is_first_merge else table.scan(replaced_folders)
    target_candidates, unaffected = split_by_filter(
        rows_to_rewrite, "event_id", conflict_filter
    )
    inserts = (unique_events, latest_events.where("action = 'inserted'"))
    rows_by_action = {
        "kept": unaffected.unionByName(
            target_candidates.join(actions, "event_id", "left_anti")
        ),
        "inserted": _union_all(*map(raw_events.as_raw_rows, inserts)),
        "updated": raw_events.as_raw_rows(latest_events.where("action = 'updated'")),
    }
    # Stage each action in separate folders, so a row's folder identifies its merge action.
    staged = _union_all(
        *(
            table.stage(table.clustered(rows)).selectExpr(
                "folder", f"'{action}' AS action"
            )
            for action, rows in rows_by_action.items()
        )
    )
    folders = materialize(staged.distinct())
    if is_first_merge or not folders.isEmpty():
        operation = (
            "overwrite"
            if is_first_merge or not replaced_folders.isEmpty()
            else "append"
        )
        table.commit(operation, folders.select("folder"), replaced_folders)
    merged = table.read(None, "_folder AS folder").join(folders, "folder", "left")
    return merged.select(*_REPORTED_COLUMNS, "action").fillna({"action": "kept"})


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
