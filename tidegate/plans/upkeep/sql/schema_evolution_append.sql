-- uses: passing_events
WITH split AS (
    SELECT *, if(ingested_at < (SELECT max(ingested_at)::DATE FROM page_events_raw), 1, 2)
        AS commit_no
    FROM passing_events)
SELECT
    commit_no,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    event_type,
    country_code,
    if(commit_no = 2, split.device_type, NULL) AS device_type,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users
FROM split
GROUP BY ALL
