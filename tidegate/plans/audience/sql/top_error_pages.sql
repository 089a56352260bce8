-- uses: passing_events
WITH pages AS (
    SELECT
        event_date,
        regexp_extract(page_url, '^[^?#]*') AS page,
        count(DISTINCT event_id) AS event_count,
        count(DISTINCT event_id) FILTER (event_type = 'error') AS error_count,
        count(DISTINCT user_id) FILTER (event_type = 'error') AS error_users
    FROM passing_events
    GROUP BY ALL)
SELECT
    event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY error_users DESC, error_count DESC, page
    )::INTEGER AS rank_no,
    * EXCLUDE (event_date),
    error_count / event_count AS error_share
FROM pages
WHERE error_count > 0
QUALIFY rank_no <= 10
