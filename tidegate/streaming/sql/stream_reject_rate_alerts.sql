-- uses: judged_messages
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS messages,
    count(*) FILTER (NOT passed) AS rejected,
    rejected / messages AS reject_rate,
    if(rejected * 10 >= messages, 'red', 'yellow') AS severity
FROM (
    SELECT passed, date_trunc('minute', arrived_at) - to_minutes(unnest(range(5))) AS window_start
    FROM judged_messages)
GROUP BY window_start
HAVING rejected * 20 > messages
