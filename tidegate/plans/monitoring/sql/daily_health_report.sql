-- uses: watched_tables, job_metrics_latest, checkpoint_stats, partition_lag
WITH own_lag AS (SELECT * FROM partition_lag WHERE consumer_group = 'quality-job')
SELECT
    table_id,
    (SELECT max(committed_at)::DATE FROM table_snapshots) AS report_date,
    job_id,
    job_status AS status,
    records_in,
    records_out,
    failed_checkpoints,
    last_checkpoint_ms,
    latest_completed_id AS checkpoint_id,
    (SELECT coalesce(max(topic_lag), 0) FROM own_lag WHERE topic = 'page_events')
        AS page_events_lag,
    (SELECT coalesce(max(topic_lag), 0) FROM own_lag WHERE topic = 'dlq_events') AS dlq_events_lag,
    row_count,
    snapshot_id,
    floor(age_micros / 36e6 + 0.5) / 100 AS snapshot_age_hours
FROM watched_tables
LEFT JOIN job_metrics_latest USING (job_id)
LEFT JOIN checkpoint_stats USING (job_id)
