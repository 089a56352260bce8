-- uses: partition_lag, dlq_latest_sample, readable_letters
WITH top AS (
    SELECT reason_prefix, count(*) AS n
    FROM readable_letters SEMI JOIN dlq_latest_sample USING (partition_id, msg_offset)
    GROUP BY reason_prefix
    ORDER BY n DESC, reason_prefix
    LIMIT 3)
SELECT
    coalesce(sum(lag) FILTER (topic = 'dlq_events'), 0)::BIGINT AS dlq_lag,
    coalesce(sum(lag) FILTER (topic = 'page_events'), 0)::BIGINT AS main_lag,
    if(dlq_lag = 0, 0, dlq_lag / (dlq_lag + main_lag)) AS dlq_rate,
    0.05::DOUBLE AS threshold,
    dlq_rate > threshold AS exceeded,
    (SELECT count(*) FROM dlq_latest_sample) AS sample_size,
    (SELECT coalesce(string_agg(reason_prefix || '=' || n, ',' ORDER BY n DESC, reason_prefix), '')
     FROM top) AS top_reasons
FROM partition_lag
WHERE consumer_group = 'quality-job'
