WITH statuses AS (
    SELECT DISTINCT
        table_id,
        polled_at,
        if(coalesce(job_id, '') = '', 'no_job', coalesce(job_state, 'UNKNOWN')) AS status
    FROM job_polls)
SELECT
    down.table_id,
    min(down.polled_at) AS noticed_at,
    up.polled_at AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(noticed_at)) / 60e6 AS down_minutes,
    arg_min(down.status, down.polled_at) AS first_status,
    count(*) AS polls
FROM (SELECT * FROM statuses WHERE status != 'RUNNING') AS down
ASOF LEFT JOIN (SELECT * FROM statuses WHERE status = 'RUNNING') AS up
    ON down.table_id = up.table_id AND down.polled_at < up.polled_at
GROUP BY down.table_id, up.polled_at
