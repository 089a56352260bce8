-- The exact numbers that the stored user sketches estimate.
-- uses: passing_events
SELECT
    event_date,
    event_type,
    count(*) AS event_count,
    count(DISTINCT user_id) AS day_users,
    (SELECT count(DISTINCT user_id) FROM passing_events AS week
     WHERE week.event_type = today.event_type
        AND week.event_date BETWEEN today.event_date - 6 AND today.event_date) AS week_users
FROM passing_events AS today
GROUP BY event_date, event_type
