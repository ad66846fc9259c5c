-- uses: whole_word_hits
WITH hits AS (
    SELECT phrase, id, date_extracted FROM extracted_jobs JOIN whole_word_hits ON text = title
    UNION ALL
    SELECT NULL, id, date_extracted FROM extracted_jobs
)
SELECT candidate_id, id,
    row_number() OVER (PARTITION BY candidate_id ORDER BY date_extracted DESC NULLS LAST, id)::INT
        AS rank,
    first(f.phrase ORDER BY filter_no) AS matched_filter
FROM filter_phrases f JOIN hits h ON h.phrase IS NOT DISTINCT FROM f.phrase
GROUP BY candidate_id, id, date_extracted
QUALIFY rank <= 15
