-- The events of each type in every hour of the days with events, up to the newest.
WITH hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT date_trunc('day', ingested_at)::TIMESTAMP AS day FROM page_events_raw)),
slots AS (
    SELECT
        hour_start,
        unnest(['page_view', 'click', 'search', 'play', 'pause', 'seek', 'error']) AS event_type
    FROM hours
    WHERE hour_start <= (SELECT max(ingested_at) FROM page_events_raw))
SELECT hour_start, event_type, count(event_id) AS event_count
FROM slots
LEFT JOIN (SELECT *, date_trunc('hour', ingested_at) AS hour_start FROM page_events_raw)
    USING (hour_start, event_type)
GROUP BY ALL
