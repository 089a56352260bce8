-- uses: readable_letters
SELECT
    date_trunc('hour', arrived_at) AS hour_start,
    reason_prefix,
    count(*) AS letters,
    letters / 3600 AS per_second,
    letters / sum(letters) OVER (PARTITION BY hour_start) AS share
FROM readable_letters
GROUP BY hour_start, reason_prefix
