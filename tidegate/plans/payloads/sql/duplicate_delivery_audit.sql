-- uses: judged_messages
SELECT
    event_id,
    count(*) AS deliveries,
    count(DISTINCT payload) AS distinct_payloads,
    count(DISTINCT partition_id) AS partition_count,
    min(arrived_at) AS first_arrived,
    max(arrived_at) AS last_arrived,
    greatest(count(*) FILTER (passed) - 1, 0) AS overcount
FROM judged_messages
WHERE error IS NULL
GROUP BY event_id
HAVING deliveries > 1
