-- uses: valid_messages
WITH marked AS (
    SELECT
        user_id,
        event_type,
        timestamp_ms,
        timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS pause
    FROM valid_messages),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp_ms)
        AS visit
    FROM marked)
SELECT
    user_id,
    make_timestamp(min(timestamp_ms) * 1000) AS started_at,
    make_timestamp(max(timestamp_ms) * 1000) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'error') AS error_count
FROM numbered
GROUP BY user_id, visit
