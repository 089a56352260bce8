-- uses: ordered_snapshots, counted_files
WITH chosen AS (
    SELECT * FROM ordered_snapshots
    WHERE committed_at <= now - INTERVAL 72 HOUR
    QUALIFY recency = min(recency) OVER (PARTITION BY table_id))
SELECT table_id, snapshot_id, page_events_aggregated.* EXCLUDE (file_id)
FROM chosen JOIN counted_files USING (table_id) JOIN page_events_aggregated USING (file_id)
WHERE added_seq <= seq_no AND seq_no < end_seq
