-- The messages of both topics.
SELECT 'page_events' AS topic, partition_id, msg_offset, arrived_at, payload FROM page_events
UNION ALL
SELECT 'dlq_events', partition_id, msg_offset, arrived_at, payload FROM dlq_events
