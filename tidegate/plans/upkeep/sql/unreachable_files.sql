-- uses: snapshot_expiry, counted_files
WITH kept AS (
    SELECT * FROM table_snapshots
    WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_expiry WHERE decision != 'expire'))
SELECT file_id, 'unreferenced' AS cause, table_id, file_path, size_bytes, row_count
FROM counted_files
ANTI JOIN kept
    ON kept.table_id = counted_files.table_id AND added_seq <= seq_no AND seq_no < end_seq
UNION ALL
SELECT file_id, 'orphan', NULL, NULL, NULL, count(*)
FROM page_events_aggregated ANTI JOIN data_files USING (file_id)
GROUP BY file_id
