-- uses: watched_tables
SELECT
    table_id,
    snapshot_id,
    row_count,
    age_micros / 3600e6 AS age_hours,
    row_count > 500000000 AS too_large,
    coalesce(age_hours > 2, false) AS stale,
    if(too_large OR stale, 'fail', 'pass') AS status
FROM watched_tables
