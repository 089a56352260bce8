-- uses: ordered_snapshots
WITH RECURSIVE links AS (
    SELECT child.snapshot_id, child.table_id, child.recency, parent.snapshot_id AS parent_id
    FROM ordered_snapshots AS child
    LEFT JOIN table_snapshots AS parent
        ON parent.snapshot_id = child.parent_id AND parent.table_id = child.table_id
        AND parent.seq_no < child.seq_no),
lineage AS (
    SELECT snapshot_id, parent_id FROM links WHERE recency = 1
    UNION ALL
    SELECT links.snapshot_id, links.parent_id
    FROM links JOIN lineage ON links.snapshot_id = lineage.parent_id),
marked AS (SELECT *, snapshot_id IN (SELECT snapshot_id FROM lineage) AS is_current FROM links),
walk AS (
    SELECT
        snapshot_id, table_id, snapshot_id AS root_id, 0::BIGINT AS depth,
        is_current AS in_current_lineage, NULL::BIGINT AS fork_id
    FROM marked
    WHERE parent_id IS NULL
    UNION ALL
    SELECT
        marked.snapshot_id, marked.table_id, root_id, depth + 1, is_current,
        CASE WHEN NOT is_current THEN if(in_current_lineage, walk.snapshot_id, fork_id) END
    FROM marked JOIN walk ON marked.parent_id = walk.snapshot_id)
SELECT * FROM walk
