-- uses: parsed_messages
SELECT
    try(time_ms - (time_ms % 300000 + 300000) % 300000) AS window_start_ms,
    if(has_type, sent['event_type'].text, 'unknown') AS event_type,
    if(has_type AND sent['country_code'].type = 'string', sent['country_code'].text, '??')
        AS country_code,
    count(*) AS messages,
    count(*) FILTER (sent_time_ms IS NULL) AS fallback_times
FROM (
    SELECT
        sent,
        sent_time_ms,
        coalesce(sent_time_ms, now_ms) AS time_ms,
        sent['event_type'].type = 'string' AS has_type
    FROM parsed_messages)
GROUP BY ALL
