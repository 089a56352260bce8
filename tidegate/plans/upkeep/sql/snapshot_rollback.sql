-- uses: ordered_snapshots, counted_files
WITH ends AS (
    SELECT
        table_id,
        latest.snapshot_id AS from_snapshot_id,
        target.snapshot_id AS to_snapshot_id,
        latest.seq_no AS from_seq,
        target.seq_no AS to_seq
    FROM ordered_snapshots AS latest JOIN ordered_snapshots AS target USING (table_id)
    WHERE latest.recency = 1 AND target.committed_at <= latest.committed_at - INTERVAL 24 HOUR
    QUALIFY target.recency = min(target.recency) OVER (PARTITION BY table_id)),
files AS (
    SELECT
        *,
        added_seq <= from_seq AND from_seq < end_seq AS was_live,
        added_seq <= to_seq AND to_seq < end_seq AS is_live
    FROM ends LEFT JOIN counted_files USING (table_id))
SELECT
    table_id,
    from_snapshot_id,
    to_snapshot_id,
    count(*) FILTER (is_live AND NOT was_live) AS files_restored,
    count(*) FILTER (was_live AND NOT is_live) AS files_dropped,
    sum(if(was_live, row_count, 0))::BIGINT AS rows_before,
    sum(if(is_live, row_count, 0))::BIGINT AS rows_after,
    sum(if(is_live, events, 0))::BIGINT AS events_after
FROM files
GROUP BY ALL
