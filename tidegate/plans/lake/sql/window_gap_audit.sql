-- uses: current_rows
SELECT
    table_id,
    window_start + INTERVAL 5 MINUTE AS gap_start,
    lead(window_start) OVER (PARTITION BY table_id ORDER BY window_start) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 5 AS missing_windows
FROM (
    SELECT DISTINCT table_id, window_start FROM current_rows
    WHERE epoch_us(window_start) % 300000000 = 0)
QUALIFY gap_start < gap_end
