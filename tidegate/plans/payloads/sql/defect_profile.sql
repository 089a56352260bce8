-- uses: judged_messages
WITH flagged AS (
    SELECT
        date_trunc('hour', arrived_at) AS hour_start,
        error,
        error IS NULL AND user_id IS NULL AS no_user,
        error IS NULL
            AND sent['duration_ms'].type IN ('string', 'array', 'object', 'float') AS drift,
        error IS NULL AND lag_ms >= 7200000 AS late,
        error IS NULL AND on_event_type IS NOT NULL AS bad_type
    FROM judged_messages)
SELECT
    hour_start,
    count(*) AS messages,
    count(error) AS unparsed,
    count(*) FILTER (no_user) AS null_user_id,
    count(*) FILTER (drift) AS schema_drift,
    count(*) FILTER (late) AS late_event,
    count(*) FILTER (bad_type) AS bad_event_type,
    count(*) FILTER (no_user OR drift OR late OR bad_type) AS any_defect
FROM flagged
GROUP BY hour_start
