-- uses: judged_messages
WITH counts AS (
    SELECT dimension, segment, gate, passed, count(*) AS n
    FROM (
        SELECT
            unnest(['device_type', 'country_code', 'client']) AS dimension,
            unnest([device_type, country_code, client]) AS segment,
            gate,
            passed
        FROM judged_messages
        WHERE error IS NULL)
    GROUP BY ALL)
SELECT
    dimension,
    segment,
    sum(n)::BIGINT AS messages,
    sum(if(passed, 0, n))::BIGINT AS rejected,
    rejected / messages AS reject_rate,
    rejected * 20 > messages AS exceeded,
    first(gate ORDER BY n DESC, gate) FILTER (NOT passed) AS top_gate
FROM counts
GROUP BY dimension, segment
