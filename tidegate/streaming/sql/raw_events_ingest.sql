-- uses: loadable_messages
SELECT
    event_id, user_id, session_id, event_type, page_url, country_code, device_type, timestamp_ms,
    duration_ms,
    coalesce(list_unique(json_keys(sent['extra'].json)), 0)::INTEGER AS extra_keys,
    sent['extra'].json ->> '$.ua' AS ua,
    ingested_at,
    ingested_at::DATE AS ingested_day
FROM loadable_messages
