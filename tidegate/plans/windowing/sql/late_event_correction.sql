-- uses: window_counts, stream_late_drop_windows
SELECT
    window_start,
    event_type,
    country_code,
    complete.event_count,
    complete.unique_users,
    on_time.event_count AS old_event_count,
    on_time.unique_users AS old_unique_users,
    CASE
        WHEN on_time.event_count IS NULL THEN 'inserted'
        WHEN on_time.event_count < complete.event_count THEN 'updated'
        ELSE 'kept'
    END AS action
FROM window_counts AS complete
LEFT JOIN stream_late_drop_windows AS on_time USING (window_start, event_type, country_code)
