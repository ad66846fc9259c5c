-- uses: filter_phrases
-- Every card text and saved title with each filter that occurs in it between word boundaries.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT text, lower(' ' || replace(text, chr(10), ' ') || ' ') AS padded
    FROM (SELECT card_text AS text FROM job_cards UNION SELECT title FROM extracted_jobs)
),
phrases AS MATERIALIZED (SELECT DISTINCT phrase, lower(phrase) AS sought FROM filter_phrases),
occurrences AS (
    SELECT *, 1::BIGINT AS n FROM texts JOIN phrases ON contains(padded, sought)
    UNION ALL
    SELECT text, padded, phrase, sought, n + instr(substr(padded, n + 1), sought)
    FROM occurrences
    WHERE contains(substr(padded, n + 1), sought)
)
SELECT DISTINCT text, phrase
FROM occurrences
WHERE n > 1 AND regexp_full_match(
    substr(padded, n - 1, 2) || substr(padded, n + length(sought) - 1, 2),
    '([\pL\pN_][^\pL\pN_]|[^\pL\pN_][\pL\pN_]){2}'
)
