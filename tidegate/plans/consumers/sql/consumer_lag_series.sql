WITH points AS (
    SELECT
        unnest((SELECT list(DISTINCT partition_id) FROM page_events)) AS partition_id,
        minute_start,
        minute_start + INTERVAL 1 MINUTE AS minute_end
    FROM (SELECT DISTINCT date_trunc('minute', arrived_at) AS minute_start FROM page_events)),
positions AS (
    SELECT
        *,
        (SELECT {'low': min(msg_offset), 'high': max(msg_offset) + 1} FROM page_events
         WHERE partition_id = points.partition_id AND arrived_at < minute_end) AS held,
        (SELECT last(committed_offset ORDER BY committed_at, committed_offset) FROM consumer_offsets
         WHERE consumer_group = 'quality-job' AND topic = 'page_events'
            AND partition_id = points.partition_id AND committed_at < minute_end) AS position
    FROM points)
SELECT
    partition_id,
    minute_start,
    held.high AS high_offset,
    position AS committed_offset,
    greatest(held.high - if(position >= 0, position, held.low), 0) AS lag
FROM positions
