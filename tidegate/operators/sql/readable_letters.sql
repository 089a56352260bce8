-- The dead letters that are one JSON object in valid UTF-8, with the id of the enclosed event.
-- uses: message_documents
SELECT
    partition_id,
    msg_offset,
    arrived_at,
    payload,
    if(sent['event'].type = 'string', sent['event'].text, NULL) AS event,
    if(sent['reason'].type = 'string', sent['reason'].text, NULL) AS reason,
    if(sent['failed_at'].type = 'string', sent['failed_at'].text, NULL) AS failed_at_text,
    if(reason IS NULL, 'unknown', split_part(reason, ':', 1)) AS reason_prefix,
    CASE WHEN json_valid(event) THEN json_extract(event, '$.*')[
        -list_position(list_reverse(json_keys(event)), 'event_id')] END AS last_id,
    if(json_type(last_id) = 'VARCHAR', last_id ->> '$', NULL) AS event_id
FROM message_documents
WHERE topic = 'dlq_events' AND is_object AND try(decode(payload)) IS NOT NULL
