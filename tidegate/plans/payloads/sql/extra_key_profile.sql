WITH uses AS (
    SELECT event_type, entry.key AS extra_key, entry.value AS value, count(*) AS n
    FROM (SELECT event_type, unnest(map_entries(extra)) AS entry FROM page_events_raw)
    GROUP BY ALL),
totals AS (SELECT event_type, count(*) AS events FROM page_events_raw GROUP BY event_type)
SELECT
    event_type,
    extra_key,
    sum(n)::BIGINT AS entries,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_values,
    sum(n) / any_value(events) AS coverage,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM uses JOIN totals USING (event_type)
GROUP BY event_type, extra_key
