-- uses: judged_messages
WITH stages (stage_no, gate) AS (
    VALUES (1, 'deserialize'), (2, 'check_null_fields'), (3, 'check_schema'),
        (4, 'check_event_type'), (5, 'check_device_type'), (6, 'check_freshness'), (7, 'all')),
counts AS (
    SELECT stage_no, gate, count(reason) AS messages
    FROM stages LEFT JOIN judged_messages USING (gate)
    GROUP BY ALL)
SELECT
    stage_no,
    gate,
    sum(messages) OVER (ORDER BY stage_no DESC)::BIGINT AS reached,
    messages,
    messages / greatest(sum(messages) OVER (), 1) AS share,
    sum(if(gate = 'all', 0, messages)) OVER (ORDER BY stage_no) / greatest(sum(messages) OVER (), 1)
        AS dlq_share
FROM counts
