WITH spells AS (
    SELECT
        partition_id,
        msg_offset AS after_offset,
        arrived_at AS idle_from,
        lead(arrived_at) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS idle_until
    FROM page_events
    QUALIFY idle_until > idle_from + INTERVAL 2 MINUTE)
SELECT
    *,
    (epoch_us(idle_until) - epoch_us(idle_from)) / 1e6 AS idle_seconds,
    (SELECT count(*) FROM page_events AS other
     WHERE other.partition_id != spells.partition_id
        AND idle_from < other.arrived_at AND other.arrived_at < idle_until) AS other_messages
FROM spells
