-- uses: distinct_cards, active_entries
WITH decided AS (
    SELECT run_id, keyword, search_location, job_id, card_id, seen_no,
        CASE WHEN contains(card_text, 'Applied') THEN 'already_applied'
            WHEN list_contains(block_words, card_text) THEN 'blocked' ELSE 'apply' END AS action
    FROM distinct_cards LEFT JOIN active_entries USING (candidate_id)
    WHERE job_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY run_id, keyword, search_location, job_id ORDER BY seen_no) = 1
)
SELECT * EXCLUDE (seen_no),
    if(action = 'apply', row_number() OVER (PARTITION BY run_id, action ORDER BY seen_no), NULL)
        ::INT AS turn
FROM decided
