-- uses: passing_events
SELECT
    session_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (event_type = 'error') AS error_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT page_url) AS page_count,
    first(page_url ORDER BY timestamp_ms, event_id, page_url) AS entry_url,
    last(page_url ORDER BY timestamp_ms, event_id, page_url) AS exit_url
FROM passing_events
WHERE session_id NOT IN ('', 'None')
GROUP BY session_id
