WITH steps AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY job_id, subtask ORDER BY scraped_at) AS previous
    FROM (
        SELECT DISTINCT * FROM metric_samples
        WHERE metric_name = 'records_out' AND isfinite(sample_value)))
SELECT
    job_id,
    date_trunc('minute', scraped_at) AS minute_start,
    sum(if(sample_value < previous, sample_value, sample_value - previous)) / 60 AS per_second,
    count(*) FILTER (sample_value < previous) AS resets
FROM steps
WHERE previous IS NOT NULL
GROUP BY job_id, minute_start
