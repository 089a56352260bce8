-- uses: current_rows
SELECT
    table_id, window_start, event_type, country_code, event_count, unique_users, processed_at,
    count(*) OVER same_key AS versions
FROM current_rows
WHERE window_start IS NOT NULL AND event_type IS NOT NULL AND country_code IS NOT NULL
WINDOW same_key AS (PARTITION BY table_id, window_start, event_type, country_code)
QUALIFY row_number() OVER (same_key ORDER BY
    processed_at DESC NULLS LAST, added_seq DESC, event_count DESC NULLS LAST,
    unique_users DESC NULLS LAST) = 1
