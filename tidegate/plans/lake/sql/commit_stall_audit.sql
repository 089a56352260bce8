-- uses: ordered_snapshots
WITH stalls AS (
    SELECT
        snapshot_id,
        table_id,
        committed_at AS stalled_from,
        lag(committed_at, 1, now) OVER (PARTITION BY table_id ORDER BY recency) AS stalled_until,
        (epoch_us(stalled_until) - epoch_us(stalled_from)) / 3600e6 AS stall_hours,
        recency = 1 AS ongoing
    FROM ordered_snapshots
    QUALIFY stall_hours > 2)
SELECT
    stalls.*,
    count(DISTINCT polled_at) AS polls,
    count(DISTINCT polled_at) FILTER (job_state = 'RUNNING') AS running_polls
FROM stalls
LEFT JOIN job_polls
    ON job_polls.table_id = stalls.table_id
    AND stalled_from < polled_at AND polled_at < stalled_until
GROUP BY ALL
