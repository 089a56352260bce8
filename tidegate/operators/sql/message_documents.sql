-- Every message with a map of what it `sent`, null unless it is an object with members.
-- uses: decoded_messages, payload_members
SELECT * EXCLUDE (pieces), coalesce(json_type(document) = 'OBJECT', false) AS is_object
FROM decoded_messages
LEFT JOIN (
    SELECT topic, partition_id, msg_offset, map_from_entries(list((key, member))) AS sent
    FROM payload_members
    GROUP BY ALL
) USING (topic, partition_id, msg_offset)
