-- The messages that fit the typed event table.
-- uses: parsed_messages
SELECT * REPLACE (duration_ms::INTEGER AS duration_ms), arrived_at AS ingested_at
FROM parsed_messages
WHERE error IS NULL AND coalesce(duration_ms, 0) BETWEEN -2147483648 AND 2147483647
