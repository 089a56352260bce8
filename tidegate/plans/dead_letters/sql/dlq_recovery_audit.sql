-- uses: readable_letters, valid_messages
WITH waits AS (
    SELECT reason_prefix, event_id, (
        SELECT min(epoch_us(message.arrived_at) - epoch_us(letter.arrived_at)) / 1e6
        FROM valid_messages AS message
        WHERE message.event_id = letter.event_id AND message.arrived_at >= letter.arrived_at
    ) AS wait
    FROM readable_letters AS letter)
SELECT
    reason_prefix,
    count(*) AS letters,
    count(event_id) AS identified,
    count(wait) AS recovered,
    avg(wait) AS mean_wait_seconds,
    max(wait) AS max_wait_seconds
FROM waits
GROUP BY reason_prefix
