SELECT
    job_id,
    date_trunc('minute', scraped_at) AS minute_start,
    count(DISTINCT (subtask, scraped_at)) AS samples,
    last(sample_value ORDER BY scraped_at, sample_value) AS last_ms,
    max(sample_value) AS max_ms,
    max_ms >= 60000 AS at_timeout
FROM metric_samples
WHERE metric_name = 'last_checkpoint_ms' AND isfinite(sample_value)
GROUP BY job_id, minute_start
