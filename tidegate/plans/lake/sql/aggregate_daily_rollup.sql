-- uses: current_rows
WITH weighed AS (
    SELECT *, sum(coalesce(event_count, 0)) OVER (
        PARTITION BY table_id, event_date, event_type, window_start)::BIGINT AS window_events
    FROM current_rows
    WHERE event_type IS NOT NULL AND event_date IS NOT NULL)
SELECT
    table_id,
    event_date,
    event_type,
    sum(coalesce(event_count, 0))::BIGINT AS event_total,
    count(DISTINCT country_code) AS countries,
    max(coalesce(unique_users, 0)) AS users_at_least,
    sum(coalesce(unique_users, 0))::BIGINT AS users_at_most,
    first(window_start ORDER BY window_events DESC, window_start) FILTER (window_start IS NOT NULL)
        AS peak_window,
    max(window_events) FILTER (window_start IS NOT NULL) AS peak_events
FROM weighed
GROUP BY ALL
