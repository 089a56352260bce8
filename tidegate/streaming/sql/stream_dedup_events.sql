-- uses: valid_messages
SELECT event_id, partition_id, msg_offset, arrived_at, user_id, event_type, page_url, timestamp_ms
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, partition_id, msg_offset) = 1
