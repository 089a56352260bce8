-- Parsed messages with each gate's own objection, and the first of them as the outcome.
-- uses: parsed_messages
SELECT
    *,
    now_ms::HUGEINT - timestamp_ms AS lag_ms,
    CASE
        WHEN user_id IS NULL THEN 'user_id is null/empty'
        WHEN event_type = '' THEN 'event_type is null/empty'
    END AS on_null_fields,
    CASE
        WHEN sent['duration_ms'].type = 'string' THEN 'duration_ms must be int, got str'
        WHEN sent['duration_ms'].type = 'array' THEN 'duration_ms must be int, got list'
        WHEN sent['duration_ms'].type = 'object' THEN 'duration_ms must be int, got dict'
        WHEN sent['duration_ms'].type = 'float' THEN 'duration_ms must be int, got float'
        WHEN sent['duration_ms'].json LIKE '-%'
            THEN 'duration_ms must be >= 0, got ' || sent['duration_ms'].json
    END AS on_schema,
    CASE WHEN event_type NOT IN ('page_view', 'click', 'search', 'play', 'pause', 'seek', 'error')
        THEN '''' || event_type || ''' not in allowed set' END AS on_event_type,
    CASE WHEN device_type NOT IN ('desktop', 'mobile', 'tablet', 'tv')
        THEN '''' || device_type || ''' not in allowed set' END AS on_device_type,
    CASE
        WHEN lag_ms > 86400000 THEN 'lag_ms=' || lag_ms || ' > 86400000'
        WHEN lag_ms < -60000 THEN 'timestamp in future by ' || -lag_ms || 'ms'
    END AS on_freshness,
    coalesce(
        'deserialize:' || error,
        'check_null_fields:' || on_null_fields,
        'check_schema:' || on_schema,
        'check_event_type:' || on_event_type,
        'check_device_type:' || on_device_type,
        'check_freshness:' || on_freshness,
        'ok') AS reason,
    if(reason = 'ok', 'all', split_part(reason, ':', 1)) AS gate,
    reason = 'ok' AS passed
FROM parsed_messages
