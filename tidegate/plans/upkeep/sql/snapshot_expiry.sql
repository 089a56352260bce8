-- uses: ordered_snapshots
SELECT
    snapshot_id,
    table_id,
    committed_at,
    CASE
        WHEN recency = 1 THEN 'keep_latest'
        WHEN committed_at < now - INTERVAL 7 DAY THEN 'expire'
        ELSE 'keep_recent'
    END AS decision,
    (epoch_us(now) - epoch_us(committed_at)) / 86400e6 AS age_days
FROM ordered_snapshots
