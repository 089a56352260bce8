-- uses: passing_events
SELECT
    CASE grouping(event_date, event_type, country_code)
        WHEN 0 THEN 'day_type_country' WHEN 1 THEN 'day_type' WHEN 3 THEN 'day' ELSE 'total'
    END AS grain,
    event_date,
    event_type,
    country_code,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions
FROM passing_events
GROUP BY ROLLUP (event_date, event_type, country_code)
