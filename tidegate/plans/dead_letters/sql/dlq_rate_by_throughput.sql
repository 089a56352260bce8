-- uses: topic_messages
SELECT
    time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
    coalesce(sum(octet_length(payload)) FILTER (topic = 'page_events'), 0) / 300
        AS main_bytes_per_second,
    coalesce(sum(octet_length(payload)) FILTER (topic = 'dlq_events'), 0) / 300
        AS dlq_bytes_per_second,
    100 * dlq_bytes_per_second / greatest(main_bytes_per_second, 1) AS dlq_percent,
    CASE WHEN dlq_percent >= 10 THEN 'red' WHEN dlq_percent >= 5 THEN 'yellow' ELSE 'green' END
        AS colour
FROM topic_messages
GROUP BY window_start
