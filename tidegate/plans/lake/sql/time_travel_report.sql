-- uses: ordered_snapshots, snapshot_log, current_rows
SELECT
    table_id,
    'snapshots' AS section,
    row_number() OVER (PARTITION BY table_id ORDER BY recency DESC)::INTEGER AS line_no,
    coalesce(operation, '?') AS label,
    NULL::BIGINT AS amount,
    snapshot_id,
    committed_at
FROM ordered_snapshots
WHERE recency <= 5
UNION ALL BY NAME
SELECT * FROM (
    SELECT
        table_id,
        'row_counts' AS section,
        unnest([1, 2, 3]) AS line_no,
        unnest(['latest', 'previous', 'delta']) AS label,
        unnest([total_records, total_records - delta, delta]) AS amount
    FROM snapshot_log
    WHERE is_latest)
WHERE amount IS NOT NULL
UNION ALL BY NAME
SELECT
    table_id,
    'top_types' AS section,
    event_type AS label,
    coalesce(sum(event_count), 0)::BIGINT AS amount,
    row_number() OVER (PARTITION BY table_id ORDER BY amount DESC, label)::INTEGER AS line_no
FROM current_rows
WHERE event_type IS NOT NULL
GROUP BY table_id, event_type
QUALIFY line_no <= 5
