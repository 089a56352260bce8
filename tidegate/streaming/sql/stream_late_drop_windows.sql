-- uses: valid_messages
SELECT
    window_start,
    window_end,
    event_type,
    country_code,
    count(*) AS event_count,
    count(DISTINCT user_key) AS unique_users
FROM valid_messages
WHERE NOT is_dropped
GROUP BY ALL
