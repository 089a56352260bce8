-- uses: readable_letters
SELECT
    row_number() OVER (ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC)::INTEGER
        AS rank_no,
    partition_id, msg_offset, arrived_at, event, reason, failed_at_text
FROM readable_letters
QUALIFY rank_no <= 200
