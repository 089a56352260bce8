WITH runs AS (
    SELECT *, count(*) FILTER (status != 'FAILED') OVER (PARTITION BY job_id ORDER BY checkpoint_id)
        AS run
    FROM job_checkpoints),
measured AS (
    SELECT *, count(*) FILTER (status = 'FAILED') OVER (PARTITION BY job_id, run) AS run_length
    FROM runs)
SELECT
    job_id,
    count(*) AS total,
    count(*) FILTER (status = 'COMPLETED') AS completed,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'IN_PROGRESS') AS in_progress,
    max(checkpoint_id) FILTER (status = 'COMPLETED') AS latest_completed_id,
    last(duration_ms ORDER BY checkpoint_id) FILTER (status = 'COMPLETED') AS latest_duration_ms,
    last(state_bytes ORDER BY checkpoint_id) FILTER (status = 'COMPLETED') AS latest_size_bytes,
    avg(duration_ms) FILTER (status = 'COMPLETED') AS mean_duration_ms,
    max(run_length) AS longest_failure_run
FROM measured
GROUP BY job_id
