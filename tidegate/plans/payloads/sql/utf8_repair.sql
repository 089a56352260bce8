-- uses: decoded_messages
SELECT
    topic,
    partition_id,
    msg_offset,
    text AS repaired,
    (len(pieces) - list_count(pieces))::INTEGER AS replacements,
    octet_length(payload)::INTEGER AS payload_bytes,
    coalesce(json_type(document) = 'OBJECT', false) AS is_json_object
FROM decoded_messages
WHERE pieces IS NOT NULL
