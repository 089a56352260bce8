-- Every polled or stored table with its last poll, its latest snapshot and its current rows.
-- uses: ordered_snapshots, current_rows
WITH polls AS (
    SELECT DISTINCT * FROM job_polls
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY table_id))
SELECT
    table_id,
    job_id,
    if(coalesce(job_id, '') = '', 'no_job', coalesce(job_state, 'UNKNOWN')) AS job_status,
    snapshot_id,
    epoch_us(now) - epoch_us(committed_at) AS age_micros,
    coalesce(held, 0) AS row_count
FROM polls
FULL JOIN (SELECT * FROM ordered_snapshots WHERE recency = 1) USING (table_id)
LEFT JOIN (SELECT table_id, count(*) AS held FROM current_rows GROUP BY table_id) USING (table_id)
