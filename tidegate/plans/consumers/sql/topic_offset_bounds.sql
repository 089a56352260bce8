-- uses: topic_messages
SELECT
    topic,
    partition_id,
    min(msg_offset) AS low_offset,
    max(msg_offset) + 1 AS high_offset,
    count(*) AS messages,
    high_offset - low_offset - messages AS missing_offsets,
    count(*) FILTER (hole > 0) AS holes,
    coalesce(max(hole), 0) AS largest_hole,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio
FROM (
    SELECT
        *,
        msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
            AS hole
    FROM topic_messages)
GROUP BY topic, partition_id
