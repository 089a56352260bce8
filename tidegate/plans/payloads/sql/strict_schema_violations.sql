-- uses: judged_messages
WITH fields AS (
    SELECT partition_id, msg_offset, passed, sent, unnest(if(is_object, [
        'event_id', 'user_id', 'session_id', 'event_type', 'page_url', 'country_code',
        'device_type', 'timestamp_ms', 'duration_ms', 'extra'], ['$'])) AS field_name
    FROM judged_messages),
sent_values AS (
    SELECT partition_id, msg_offset, passed, field_name, unnest(sent[field_name]) FROM fields)
SELECT
    partition_id,
    msg_offset,
    field_name,
    CASE
        WHEN field_name = '$' THEN 'type'
        WHEN type IS NULL
            THEN if(field_name IN ('user_id', 'duration_ms', 'extra'), NULL, 'required')
        WHEN field_name IN ('user_id', 'duration_ms') AND type = 'null' THEN NULL
        WHEN field_name = 'extra' THEN if(type = 'object', NULL, 'type')
        WHEN field_name IN ('timestamp_ms', 'duration_ms') THEN CASE
            WHEN number IS NULL OR number != trunc(number) THEN 'type'
            WHEN number < 0 THEN 'minimum' END
        WHEN type != 'string' THEN 'type'
        WHEN field_name = 'event_type' AND text NOT IN
            ('page_view', 'click', 'search', 'play', 'pause', 'seek', 'error') THEN 'enum'
        WHEN field_name = 'device_type' AND text NOT IN
            ('desktop', 'mobile', 'tablet', 'tv') THEN 'enum'
        WHEN field_name = 'country_code' AND length(text) != 2 THEN 'length'
    END AS rule_name,
    passed AS passes_gates
FROM sent_values
WHERE rule_name IS NOT NULL
