-- uses: parsed_messages
SELECT
    error,
    CASE error
        WHEN 'invalid JSON' THEN if(coalesce(text, '') = '', 'empty', 'malformed')
        WHEN 'missing required fields' THEN array_to_string(missing, ',')
        WHEN 'type coercion failed' THEN if(sent_time_ms IS NULL, 'timestamp_ms', 'extra')
        ELSE CASE json_type(document)
            WHEN 'ARRAY' THEN 'list'
            WHEN 'VARCHAR' THEN 'str'
            WHEN 'BOOLEAN' THEN 'bool'
            WHEN 'NULL' THEN 'NoneType'
            ELSE if(regexp_matches(text, '[.eE]'), 'float', 'int') END
    END AS detail,
    count(*) AS messages,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM parsed_messages
WHERE error IS NOT NULL
GROUP BY ALL
