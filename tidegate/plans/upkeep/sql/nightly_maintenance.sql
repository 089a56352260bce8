-- uses: watched_tables, validate_snapshot, compaction_plan, snapshot_expiry
WITH plans AS (
    SELECT table_id, sum(files_before) AS listed, sum(files_after) AS planned
    FROM compaction_plan
    GROUP BY table_id),
expiries AS (
    SELECT table_id, count(*) AS expired
    FROM snapshot_expiry WHERE decision = 'expire' GROUP BY ALL)
SELECT
    table_id,
    coalesce(status, 'pass') AS status,
    coalesce(listed, 0)::BIGINT AS files_before,
    coalesce(planned, 0)::BIGINT AS files_planned,
    coalesce(expired, 0) AS expired_snapshots,
    row_count,
    snapshot_id
FROM watched_tables
LEFT JOIN (SELECT table_id, status FROM validate_snapshot) USING (table_id)
LEFT JOIN plans USING (table_id)
LEFT JOIN expiries USING (table_id)
WHERE job_status = 'RUNNING'
UNION ALL BY NAME
SELECT table_id, 'skipped' AS status FROM watched_tables WHERE job_status != 'RUNNING'
