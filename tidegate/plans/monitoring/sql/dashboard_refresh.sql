-- uses: events_per_second, dlq_rate_by_throughput, consumer_lag_series
-- uses: checkpoint_duration_series, dlq_reason_share_hourly
WITH points (panel, series, point_time, point_value) AS (
    SELECT 'throughput', 'all', minute_start, sum(per_second) FROM events_per_second GROUP BY ALL
    UNION ALL
    SELECT 'dlq_rate', 'all', window_start, dlq_percent FROM dlq_rate_by_throughput
    UNION ALL
    SELECT 'consumer_lag', partition_id::VARCHAR, minute_start, lag FROM consumer_lag_series
    UNION ALL
    SELECT 'checkpoint_ms', job_id, minute_start, last_ms FROM checkpoint_duration_series
    UNION ALL
    SELECT 'dlq_reasons', reason_prefix, hour_start, per_second FROM dlq_reason_share_hourly)
SELECT * FROM points
WHERE date_trunc('hour', point_time) = (SELECT date_trunc('hour', max(arrived_at)) FROM page_events)
