-- The main topic's messages as typed events, or with the error that prevents it.
-- uses: message_documents
WITH checked AS (
    SELECT
        *,
        epoch_us(arrived_at) // 1000 AS now_ms,
        CASE sent['timestamp_ms'].type
            WHEN 'integer' THEN try_cast(sent['timestamp_ms'].json AS BIGINT)
            WHEN 'float' THEN try_cast(trunc(sent['timestamp_ms'].number) AS BIGINT)
            WHEN 'boolean' THEN (sent['timestamp_ms'].json = 'true')::BIGINT
            WHEN 'string' THEN try_cast(
                regexp_extract(sent['timestamp_ms'].text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        END AS sent_time_ms,
        list_filter(
            ['country_code', 'device_type', 'event_id', 'event_type', 'page_url', 'session_id',
             'timestamp_ms'],
            lambda key: sent[key] IS NULL) AS missing,
        CASE
            WHEN document IS NULL THEN 'invalid JSON'
            WHEN NOT is_object THEN 'payload must be a JSON object'
            WHEN missing != [] THEN 'missing required fields'
            WHEN sent_time_ms IS NULL
                OR NOT (sent['extra'].is_empty OR sent['extra'].type = 'object')
                THEN 'type coercion failed'
        END AS error,
        if(error IS NULL, sent, NULL) AS event
    FROM message_documents
    WHERE topic = 'page_events')
SELECT
    * EXCLUDE (event),
    event['event_id'].as_text AS event_id,
    if(event['user_id'].is_empty, NULL, event['user_id'].as_text) AS user_id,
    event['session_id'].as_text AS session_id,
    event['event_type'].as_text AS event_type,
    event['page_url'].as_text AS page_url,
    event['country_code'].as_text AS country_code,
    event['device_type'].as_text AS device_type,
    if(error IS NULL, sent_time_ms, NULL) AS timestamp_ms,
    CASE event['duration_ms'].type
        WHEN 'integer' THEN try_cast(event['duration_ms'].json AS BIGINT)
        WHEN 'boolean' THEN (event['duration_ms'].json = 'true')::BIGINT
    END AS duration_ms,
    if(json_type(event['extra'].json, '$.ua') = 'VARCHAR', event['extra'].json ->> '$.ua', '(none)')
        AS client
FROM checked
