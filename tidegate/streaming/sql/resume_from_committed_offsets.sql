-- uses: judged_messages, partition_lag
WITH starts AS (
    SELECT partition_id, if(committed_offset >= 0, committed_offset, low_offset) AS start_offset
    FROM partition_lag
    WHERE consumer_group = 'quality-job' AND topic = 'page_events')
SELECT
    partition_id,
    start_offset,
    count(*) FILTER (msg_offset >= start_offset AND passed) AS valid,
    count(*) FILTER (msg_offset >= start_offset AND NOT passed) AS rejected,
    greatest(max(msg_offset) + 1, start_offset) AS next_offset
FROM starts JOIN judged_messages USING (partition_id)
GROUP BY partition_id, start_offset
