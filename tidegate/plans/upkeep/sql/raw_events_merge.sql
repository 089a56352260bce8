-- uses: loadable_messages
SELECT
    event_id, user_id, event_type, timestamp_ms, duration_ms, ingested_at,
    if(event_id IN (SELECT event_id FROM page_events_raw), 'updated', 'inserted') AS action
FROM loadable_messages
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1
UNION ALL
SELECT event_id, user_id, event_type, timestamp_ms, duration_ms, ingested_at, 'kept'
FROM page_events_raw ANTI JOIN loadable_messages USING (event_id)
