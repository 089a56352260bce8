-- The stored events with the first gate that each fails.
SELECT
    *,
    CASE
        WHEN coalesce(user_id, '') = '' OR event_type = '' THEN 'check_null_fields'
        WHEN duration_ms < 0 THEN 'check_schema'
        WHEN event_type NOT IN ('page_view', 'click', 'search', 'play', 'pause', 'seek', 'error')
            THEN 'check_event_type'
        WHEN device_type NOT IN ('desktop', 'mobile', 'tablet', 'tv') THEN 'check_device_type'
        WHEN (epoch_us(ingested_at) // 1000)::HUGEINT - timestamp_ms NOT BETWEEN -60000 AND 86400000
            THEN 'check_freshness'
        ELSE 'all'
    END AS gate
FROM page_events_raw
