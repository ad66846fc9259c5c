-- uses: distinct_cards
WITH firsts AS (
    SELECT *, (run_id, candidate_id, keyword, search_location, distance) AS search
    FROM distinct_cards
    WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search, job_id ORDER BY seen_no) = 1
)
SELECT card_id, run_id, candidate_id, keyword, search_location, distance, job_id,
    row_number() OVER (PARTITION BY search ORDER BY seen_no)::INT AS turn
FROM firsts
QUALIFY turn <= 15
