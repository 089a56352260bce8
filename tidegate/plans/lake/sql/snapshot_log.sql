-- uses: ordered_snapshots, counted_files
WITH sized AS (
    SELECT
        ordered_snapshots.*,
        sum(if(added_seq = seq_no, row_count, 0))::BIGINT AS added_records,
        sum(if(removed_seq = seq_no, row_count, 0))::BIGINT AS removed_records,
        sum(if(added_seq <= seq_no AND seq_no < end_seq, row_count, 0))::BIGINT AS total_records
    FROM ordered_snapshots LEFT JOIN counted_files USING (table_id)
    GROUP BY ALL)
SELECT
    snapshot_id,
    table_id,
    committed_at,
    operation,
    lead(snapshot_id) OVER newest_first AS previous_id,
    recency = 1 AS is_latest,
    added_records,
    removed_records,
    total_records,
    total_records - lead(total_records) OVER newest_first AS delta,
    (epoch_us(now) - epoch_us(committed_at)) / 3600e6 AS age_hours
FROM sized
WINDOW newest_first AS (PARTITION BY table_id ORDER BY recency)
