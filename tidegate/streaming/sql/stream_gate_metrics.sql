-- uses: judged_messages
SELECT
    partition_id,
    msg_offset,
    if(passed, 'pass', 'fail') AS gate_result,
    if(passed, 'all', reason) AS reason,
    now_ms AS ts
FROM judged_messages
