-- The counts of the windows that the final watermark has closed.
-- uses: valid_messages, window_counts
SELECT * FROM window_counts
WHERE epoch_ms(window_end) <= (SELECT max(timestamp_ms) - 120000 FROM valid_messages)
