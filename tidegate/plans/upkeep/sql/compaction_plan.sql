-- uses: current_files
SELECT
    table_id,
    event_type,
    event_date,
    count(*) AS files_before,
    count(*) FILTER (size_bytes < 268435456) AS small_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    least(greatest(ceil(total_bytes / 268435456), 1), files_before)::BIGINT AS files_after,
    files_after < files_before AS rewrite
FROM current_files
GROUP BY table_id, event_type, event_date
