SELECT
    consumer_group,
    topic,
    partition_id,
    committed_at AS rewound_at,
    lag(max(committed_offset)) OVER (
        PARTITION BY consumer_group, topic, partition_id ORDER BY committed_at) AS from_offset,
    max(committed_offset) AS to_offset,
    from_offset - to_offset AS offsets_repeated
FROM consumer_offsets
WHERE committed_offset >= 0
GROUP BY consumer_group, topic, partition_id, committed_at
QUALIFY to_offset < from_offset
