-- Every snapshot with its place from the table's latest (1), and the time of the newest commit.
SELECT
    *,
    row_number() OVER (PARTITION BY table_id ORDER BY committed_at DESC, seq_no DESC) AS recency,
    max(committed_at) OVER () AS now
FROM table_snapshots
