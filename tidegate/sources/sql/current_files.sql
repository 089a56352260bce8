-- The files that are live at each table's latest snapshot.
-- uses: ordered_snapshots, counted_files
SELECT counted_files.*
FROM counted_files JOIN ordered_snapshots USING (table_id)
WHERE recency = 1 AND added_seq <= seq_no AND seq_no < end_seq
