-- uses: judged_events
SELECT event_id, ingested_at, gate, gate = 'all' AS passed FROM judged_events
