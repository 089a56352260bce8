-- uses: valid_messages
SELECT
    event_type,
    country_code,
    count(*) AS valid,
    count(*) FILTER (timestamp_ms < newest_ms - 120000) AS behind,
    count(*) FILTER (is_dropped) AS dropped,
    max(newest_ms - 120000 - timestamp_ms) FILTER (timestamp_ms < newest_ms - 120000)
        AS max_behind_ms
FROM valid_messages
GROUP BY ALL
