-- uses: judged_messages
SELECT *, messages / sum(messages) OVER () AS share
FROM (
    SELECT
        on_null_fields IS NOT NULL AS fails_null_fields,
        on_schema IS NOT NULL AS fails_schema,
        on_event_type IS NOT NULL AS fails_event_type,
        on_device_type IS NOT NULL AS fails_device_type,
        on_freshness IS NOT NULL AS fails_freshness,
        count(*) AS messages
    FROM judged_messages
    WHERE error IS NULL
    GROUP BY ALL)
