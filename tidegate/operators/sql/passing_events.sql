-- The stored events that pass every gate.
-- uses: judged_events
SELECT *, make_timestamp(timestamp_ms * 1000) AS event_time, event_time::DATE AS event_date
FROM judged_events
WHERE gate = 'all'
