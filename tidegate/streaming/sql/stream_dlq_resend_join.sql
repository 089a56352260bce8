-- uses: readable_letters, valid_messages
SELECT
    letter.partition_id AS dlq_partition_id,
    letter.msg_offset AS dlq_offset,
    message.partition_id,
    message.msg_offset,
    event_id,
    reason_prefix,
    (epoch_us(message.arrived_at) - epoch_us(letter.arrived_at)) / 1e6 AS wait_seconds
FROM readable_letters AS letter JOIN valid_messages AS message USING (event_id)
WHERE message.arrived_at BETWEEN letter.arrived_at AND letter.arrived_at + INTERVAL 1 HOUR
