WITH commits AS (SELECT * FROM consumer_offsets WHERE topic = 'page_events'),
waiting AS (
    SELECT
        unnest((SELECT list(DISTINCT consumer_group) FROM commits)) AS consumer_group,
        partition_id, msg_offset, arrived_at
    FROM page_events),
covered AS (
    SELECT *, (
        SELECT min(committed_at) FROM commits
        WHERE consumer_group = waiting.consumer_group AND partition_id = waiting.partition_id
            AND committed_offset > msg_offset) AS covered_at
    FROM waiting),
hours AS (
    SELECT
        consumer_group,
        date_trunc('hour', arrived_at) AS hour_start,
        count(*) AS messages,
        count(*) FILTER (covered_at IS NULL) AS uncommitted,
        list_sort(list(greatest(epoch_us(covered_at) - epoch_us(arrived_at), 0) // 1000)
            FILTER (covered_at IS NOT NULL)) AS waits
    FROM covered
    GROUP BY consumer_group, hour_start)
SELECT
    * EXCLUDE (waits),
    waits[(len(waits) * 50 + 99) // 100] AS p50_ms,
    waits[(len(waits) * 95 + 99) // 100] AS p95_ms,
    waits[-1] AS max_ms
FROM hours
