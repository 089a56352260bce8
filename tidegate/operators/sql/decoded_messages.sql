-- Each payload as text, and as a JSON document if it is one. Broken UTF-8 is cut into characters
-- and maximal ill-formed parts. DuckDB also takes NaN and trailing commas, which JSON does not.
-- uses: topic_messages
SELECT
    *,
    coalesce(try(decode(payload)), array_to_string(
        list_transform(pieces, lambda piece: coalesce(piece, chr(65533))), '')) AS text,
    CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN json(text) END AS document
FROM (
    SELECT *, CASE WHEN try(decode(payload)) IS NULL THEN list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}|..'),
        lambda piece: if(
            regexp_full_match(piece, '[0-7].|[CD].{3}|E.{5}|F.{7}'),
            decode(unhex(piece), 'replace'), NULL)) END AS pieces
    FROM topic_messages)
