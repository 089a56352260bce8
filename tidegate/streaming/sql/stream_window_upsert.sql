-- uses: valid_messages
SELECT
    window_start,
    window_end,
    event_type,
    country_code,
    count(*) AS event_count,
    count(DISTINCT user_key) AS unique_users,
    count(*) FILTER (arrived_at >= window_end + INTERVAL 2 MINUTE) AS late_count,
    max(arrived_at) AS last_arrived_at
FROM valid_messages
GROUP BY window_start, window_end, event_type, country_code
