-- The rows that are live at each table's latest snapshot.
-- uses: current_files
SELECT table_id, added_seq, page_events_aggregated.*
FROM page_events_aggregated JOIN current_files USING (file_id)
