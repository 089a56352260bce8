-- uses: payload_members, message_documents
SELECT
    key AS field_name,
    member.type AS json_type,
    count(*) AS messages,
    count(*) / (SELECT count(*) FROM message_documents WHERE topic = 'page_events' AND is_object)
        AS share,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen,
    key IN ('event_id', 'user_id', 'session_id', 'event_type', 'page_url', 'country_code',
        'device_type', 'timestamp_ms', 'duration_ms', 'extra') AS declared
FROM payload_members
WHERE topic = 'page_events'
GROUP BY key, member.type
