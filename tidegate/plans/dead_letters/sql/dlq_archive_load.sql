-- uses: readable_letters
WITH timed AS (
    SELECT *, regexp_extract(
        failed_at_text,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
        ['local', 'sign', 'hours', 'minutes']) AS stated
    FROM readable_letters)
SELECT
    partition_id,
    msg_offset,
    reason_prefix,
    if(contains(reason, ':'), reason[length(reason_prefix) + 2:], NULL) AS reason_detail,
    event,
    coalesce(
        try_cast(stated.local AS TIMESTAMP) - to_minutes(if(stated.sign = '-', -1, 1) * coalesce(
            60 * try_cast(stated.hours AS INTEGER) + try_cast(stated.minutes AS INTEGER), 0)),
        arrived_at) AS failed_at,
    failed_at::DATE AS failed_date,
    count(*) OVER (PARTITION BY payload) AS copies
FROM timed
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY arrived_at, partition_id, msg_offset) = 1
