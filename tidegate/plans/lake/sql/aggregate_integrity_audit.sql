-- uses: current_rows
SELECT
    table_id,
    count(file_id) AS row_count,
    count(file_id) FILTER (
        window_start IS NULL OR window_end IS NULL OR event_type IS NULL OR country_code IS NULL
        OR event_count IS NULL OR unique_users IS NULL OR processed_at IS NULL
        OR event_date IS NULL) AS with_nulls,
    count(*) FILTER (epoch_us(window_start) % 300000000 != 0) AS misaligned,
    count(*) FILTER (window_end != window_start + INTERVAL 5 MINUTE) AS wrong_length,
    count(*) FILTER (event_date != window_start::DATE) AS wrong_date,
    count(*) FILTER (event_count < 1 OR unique_users < 0 OR unique_users > event_count)
        AS bad_counts,
    count(*) FILTER (processed_at < window_end) AS premature,
    row_count - count(DISTINCT (window_start, event_type, country_code))
        FILTER (file_id IS NOT NULL)
        AS surplus_rows
FROM (SELECT DISTINCT table_id FROM table_snapshots) LEFT JOIN current_rows USING (table_id)
GROUP BY table_id
