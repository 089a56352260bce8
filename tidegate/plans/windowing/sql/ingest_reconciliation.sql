-- uses: judged_messages, valid_messages
SELECT
    partition_id,
    date_trunc('hour', arrived_at) AS hour_start,
    count(*) AS messages,
    count(error) AS unparsed,
    count(*) FILTER (error IS NULL AND NOT passed) AS gate_rejected,
    count(*) FILTER (is_dropped) AS dropped_late,
    count(*) FILTER (NOT is_dropped) AS counted,
    (messages - counted) / messages AS loss_share,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM judged_messages
LEFT JOIN (SELECT partition_id, msg_offset, is_dropped FROM valid_messages)
    USING (partition_id, msg_offset)
GROUP BY partition_id, hour_start
