-- Each user takes the smallest label among those who share a session, until nothing changes.
-- uses: passing_events
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, if(session_id IN ('', 'None'), NULL, session_id) AS session_id
    FROM passing_events),
offers (user_id, label) AS (
    SELECT DISTINCT user_id, user_id FROM visits
    UNION ALL
    SELECT user_id, min(offered)
    FROM (
        SELECT
            user_id,
            label,
            if(session_id IS NULL, label, min(label) OVER (PARTITION BY session_id)) AS offered
        FROM offers JOIN visits USING (user_id))
    GROUP BY user_id, label
    QUALIFY bool_or(min(offered) < label) OVER ()),
identities AS (SELECT user_id, min(label) AS identity_id FROM offers GROUP BY user_id),
sizes AS (
    SELECT
        identity_id,
        count(DISTINCT user_id) AS identity_users,
        count(DISTINCT session_id) AS identity_sessions
    FROM identities JOIN visits USING (user_id)
    GROUP BY identity_id)
SELECT * FROM identities JOIN sizes USING (identity_id)
