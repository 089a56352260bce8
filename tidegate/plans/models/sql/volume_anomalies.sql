-- uses: hourly_volumes
WITH usual AS (
    SELECT *, median(event_count) OVER (PARTITION BY event_type, hour(hour_start)) AS expected
    FROM hourly_volumes)
SELECT
    *,
    median(abs(event_count - expected)) OVER (PARTITION BY event_type, hour(hour_start)) AS mad,
    (event_count - expected) / greatest(1.4826 * mad, 1) AS score,
    abs(score) > 3.5 AS anomalous
FROM usual
