-- The valid messages with their window, their user and the newest valid time before them.
-- uses: judged_messages
SELECT
    *,
    timestamp_ms // 300000 * 300000 + 300000 AS window_end_ms,
    make_timestamp((window_end_ms - 300000) * 1000) AS window_start,
    make_timestamp(window_end_ms * 1000) AS window_end,
    CASE WHEN sent['user_id'].type NOT IN ('array', 'object')
        THEN regexp_replace(sent['user_id'].json, '\.0$', '') END AS user_key,
    max(timestamp_ms) OVER (
        PARTITION BY partition_id ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms,
    coalesce(window_end_ms <= newest_ms - 120000, false) AS is_dropped
FROM judged_messages
WHERE passed
