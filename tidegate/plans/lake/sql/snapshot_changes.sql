-- uses: table_as_of_read, current_rows
WITH weighted AS (
    SELECT * EXCLUDE (snapshot_id), -1 AS weight FROM table_as_of_read
    UNION ALL BY NAME
    SELECT * EXCLUDE (added_seq, file_id), 1 AS weight FROM current_rows),
netted AS (SELECT * EXCLUDE (weight), sum(weight)::BIGINT AS net FROM weighted GROUP BY ALL)
SELECT
    table_id,
    if(net > 0, 'insert', 'delete') AS change_type,
    abs(net) AS copies,
    * EXCLUDE (table_id, net)
FROM netted
WHERE net != 0
