-- uses: readable_letters
SELECT
    partition_id,
    msg_offset,
    reason_prefix,
    reason,
    greatest(count(*) OVER (PARTITION BY reason_prefix) / 100, 1) AS weight
FROM readable_letters
QUALIFY row_number() OVER (
    PARTITION BY reason_prefix ORDER BY sha256(partition_id || ':' || msg_offset)) <= 100
