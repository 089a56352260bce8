WITH series AS (
    SELECT
        job_id,
        metric_name,
        last(sample_value ORDER BY scraped_at) FILTER (isfinite(sample_value)) AS latest,
        max(scraped_at) AS last_scraped_at
    FROM metric_samples
    GROUP BY job_id, metric_name, subtask)
SELECT
    job_id,
    sum(latest) FILTER (metric_name = 'records_in') AS records_in,
    sum(latest) FILTER (metric_name = 'records_out') AS records_out,
    sum(latest) FILTER (metric_name = 'failed_checkpoints') AS failed_checkpoints,
    max(latest) FILTER (metric_name = 'last_checkpoint_ms') AS last_checkpoint_ms,
    min(latest) FILTER (metric_name = 'input_watermark') AS input_watermark,
    max(last_scraped_at) AS last_scraped_at
FROM series
GROUP BY job_id
