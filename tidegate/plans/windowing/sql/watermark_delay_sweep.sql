-- uses: valid_messages
WITH delays AS (SELECT unnest([0, 30, 120, 600, 3600, 21600, 86400]) AS delay_seconds),
losses AS (
    SELECT delay_seconds, count(*) AS lost, any_value(group_size) AS group_size
    FROM (
        SELECT *, count(*) OVER (PARTITION BY window_start, event_type, country_code) AS group_size
        FROM valid_messages)
    JOIN delays ON window_end_ms + delay_seconds * 1000 <= newest_ms
    GROUP BY delay_seconds, window_start, event_type, country_code)
SELECT
    delay_seconds,
    coalesce(sum(lost), 0)::BIGINT AS dropped,
    coalesce(sum(lost) / (SELECT count(*) FROM valid_messages), 0) AS dropped_share,
    count(lost) AS groups_affected,
    count(*) FILTER (lost = group_size) AS groups_lost
FROM delays LEFT JOIN losses USING (delay_seconds)
GROUP BY delay_seconds
