-- uses: judged_messages, valid_messages
WITH ungated AS (
    SELECT
        partition_id,
        msg_offset,
        coalesce(sent_time_ms, now_ms) > now_ms + 60000 AS is_poison,
        max(coalesce(sent_time_ms, now_ms)) OVER (
            PARTITION BY partition_id ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_claimed_ms
    FROM judged_messages)
SELECT
    partition_id,
    count(is_dropped) AS valid,
    count(*) FILTER (is_dropped) AS dropped_gated,
    count(*) FILTER (window_end_ms + 120000 <= newest_claimed_ms) AS dropped_ungated,
    min(msg_offset) FILTER (is_poison) AS first_poison_offset
FROM ungated LEFT JOIN valid_messages USING (partition_id, msg_offset)
GROUP BY partition_id
