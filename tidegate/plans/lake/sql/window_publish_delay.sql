WITH firsts AS (
    SELECT table_id, window_end, min(added_seq) AS seq_no
    FROM page_events_aggregated JOIN data_files USING (file_id)
    WHERE window_end IS NOT NULL
    GROUP BY ALL)
SELECT
    table_id,
    (window_end - INTERVAL 5 MINUTE)::DATE AS event_date,
    count(*) AS windows,
    count(*) FILTER (delay IS NULL) AS unknown_windows,
    count(*) FILTER (delay > 7200) AS overdue_windows,
    avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (
    SELECT table_id, window_end, (epoch_us(committed_at) - epoch_us(window_end)) / 1e6 AS delay
    FROM firsts LEFT JOIN table_snapshots USING (table_id, seq_no))
GROUP BY ALL
