-- uses: screened_cards
SELECT job_id, card_id, candidate_id, keyword, distance, seen_at,
    count(*) FILTER (eligible) OVER (PARTITION BY job_id) AS eligible_cards,
    row_number() OVER (PARTITION BY job_id ORDER BY seen_no) - 1 AS rejected_before
FROM screened_cards
QUALIFY eligible AND row_number() OVER (PARTITION BY job_id, eligible ORDER BY seen_no) = 1
