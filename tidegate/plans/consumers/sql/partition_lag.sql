-- uses: topic_messages
WITH readers AS (
    SELECT consumer_group, unnest(['page_events', 'dlq_events']) AS topic
    FROM (SELECT consumer_group FROM consumer_offsets UNION SELECT 'quality-job')),
bounds AS (
    SELECT topic, partition_id, min(msg_offset) AS low_offset, max(msg_offset) + 1 AS high_offset
    FROM topic_messages
    GROUP BY ALL),
positions AS (
    SELECT
        consumer_group,
        topic,
        partition_id,
        last(committed_offset ORDER BY committed_at, committed_offset) AS committed_offset
    FROM consumer_offsets
    GROUP BY ALL)
SELECT
    consumer_group, topic, partition_id, low_offset, high_offset, committed_offset,
    greatest(high_offset - if(committed_offset >= 0, committed_offset, low_offset), 0) AS lag,
    sum(lag) OVER (PARTITION BY consumer_group, topic)::BIGINT AS topic_lag
FROM readers
JOIN bounds USING (topic)
LEFT JOIN positions USING (consumer_group, topic, partition_id)
