-- The top-level members of every object payload, a repeated key with its last value.
-- uses: decoded_messages
SELECT topic, partition_id, msg_offset, arrived_at, key, {
    'json': value,
    'text': value::JSON ->> '$',
    'number': try_cast(value AS DOUBLE),
    'type': CASE
        WHEN value LIKE '"%' THEN 'string'
        WHEN value LIKE '{%' THEN 'object'
        WHEN value LIKE '[%' THEN 'array'
        WHEN value IN ('true', 'false') THEN 'boolean'
        WHEN value = 'null' THEN 'null'
        WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
        ELSE 'float' END,
    'is_empty': value IN ('null', 'false', '""', '[]', '{}')
        OR coalesce(try_cast(value AS DOUBLE) = 0, false),
    'as_text': CASE value WHEN 'null' THEN 'None' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
        ELSE value::JSON ->> '$' END} AS member
FROM (
    SELECT
        topic, partition_id, msg_offset, arrived_at,
        unnest(json_keys(document)) AS key,
        unnest(json_extract(document, '$.*'))::VARCHAR AS value,
        generate_subscripts(json_keys(document), 1) AS place
    FROM decoded_messages
    WHERE json_type(document) = 'OBJECT')
QUALIFY place = max(place) OVER (PARTITION BY topic, partition_id, msg_offset, key)
