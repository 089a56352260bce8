-- uses: topic_messages
WITH checks AS (
    SELECT DISTINCT date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS checked_at
    FROM topic_messages),
bounds AS (
    SELECT checked_at, topic, partition_id, min(msg_offset) AS low, max(msg_offset) + 1 AS high
    FROM checks JOIN topic_messages ON arrived_at < checked_at
    GROUP BY ALL),
positions AS (
    SELECT
        checked_at,
        topic,
        partition_id,
        last(committed_offset ORDER BY committed_at, committed_offset) AS position
    FROM checks JOIN consumer_offsets ON committed_at < checked_at
    WHERE consumer_group = 'quality-job'
    GROUP BY ALL),
lags AS (
    SELECT *, greatest(high - if(position >= 0, position, low), 0) AS lag
    FROM bounds LEFT JOIN positions USING (checked_at, topic, partition_id))
SELECT
    checked_at,
    sum(if(topic = 'dlq_events', lag, 0))::BIGINT AS dlq_lag,
    sum(if(topic = 'page_events', lag, 0))::BIGINT AS main_lag,
    if(dlq_lag = 0, 0, dlq_lag / (dlq_lag + main_lag)) AS dlq_rate,
    dlq_lag * 19 > main_lag AS exceeded
FROM lags
GROUP BY checked_at
