-- uses: snapshot_log, watched_tables
SELECT table_id, snapshot_id, committed_at, operation, added_records, total_records
FROM watched_tables LEFT JOIN snapshot_log USING (table_id, snapshot_id)
