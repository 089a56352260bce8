-- uses: judged_messages
SELECT
    gate AS old_gate,
    CASE
        WHEN error IS NOT NULL THEN 'deserialize'
        WHEN on_null_fields IS NOT NULL THEN 'check_null_fields'
        WHEN length(country_code) != 2 THEN 'check_country'
        WHEN on_schema IS NOT NULL THEN 'check_schema'
        WHEN on_event_type IS NOT NULL THEN 'check_event_type'
        WHEN on_device_type IS NOT NULL THEN 'check_device_type'
        WHEN lag_ms NOT BETWEEN -60000 AND 3600000 THEN 'check_freshness'
        ELSE 'all'
    END AS new_gate,
    count(*) AS messages
FROM judged_messages
GROUP BY ALL
