-- uses: readable_letters
SELECT
    reason_prefix,
    count(*) AS letters,
    letters / sum(letters) OVER () AS share,
    row_number() OVER (ORDER BY letters DESC, reason_prefix)::INTEGER AS rank_no
FROM readable_letters
GROUP BY reason_prefix
