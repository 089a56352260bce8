-- uses: valid_messages
SELECT
    window_start,
    window_end,
    event_type,
    country_code,
    count(*) AS event_count,
    count(DISTINCT user_key) AS unique_users,
    window_start::DATE AS event_date
FROM valid_messages
GROUP BY ALL
