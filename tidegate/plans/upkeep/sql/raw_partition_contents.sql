-- What each partition of the event history holds, however many files it is kept in.
SELECT
    ingested_at::DATE AS ingested_day,
    event_type,
    count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_events,
    coalesce(sum(cardinality(extra)), 0)::BIGINT AS extra_entries,
    coalesce(sum(duration_ms), 0)::BIGINT AS duration_sum
FROM page_events_raw
GROUP BY ALL
