-- uses: parsed_messages
SELECT
    partition_id, msg_offset, error, event_id, user_id, session_id, event_type, page_url,
    country_code, device_type, timestamp_ms, duration_ms
FROM parsed_messages
