-- uses: judged_messages
WITH slotted AS (SELECT now_ms // 300000 AS slot, gate, passed FROM judged_messages),
breaches AS (
    SELECT slot, avg((NOT passed)::INTEGER) AS rate, slot - row_number() OVER (ORDER BY slot) AS run
    FROM slotted
    GROUP BY slot
    HAVING 20 * count(*) FILTER (NOT passed) > count(*)),
members AS (
    SELECT *, count(*) OVER (PARTITION BY run, gate) AS of_gate
    FROM slotted JOIN breaches USING (slot))
SELECT
    make_timestamp(min(slot) * 300000000) AS started_at,
    make_timestamp((max(slot) + 1) * 300000000) AS ended_at,
    count(DISTINCT slot) AS window_count,
    count(*) AS messages,
    count(*) FILTER (NOT passed) AS rejected,
    max(rate) AS peak_rate,
    first(gate ORDER BY of_gate DESC, gate) FILTER (NOT passed) AS top_gate
FROM members
GROUP BY run
