-- Every listed file with its rows and their events, and the commit that ends its life.
SELECT
    data_files.*,
    coalesce(removed_seq, 9223372036854775807) AS end_seq,
    coalesce(row_count, 0) AS row_count,
    coalesce(events, 0) AS events
FROM data_files
LEFT JOIN (
    SELECT file_id, count(*) AS row_count, sum(event_count) AS events
    FROM page_events_aggregated
    GROUP BY file_id
) USING (file_id)
