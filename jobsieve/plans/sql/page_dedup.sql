-- uses: distinct_cards
SELECT page_id, job_id, first(card_id ORDER BY pos, card_id) AS card_id, min(pos) AS pos,
    count(*) AS shown
FROM distinct_cards
WHERE job_id IS NOT NULL
GROUP BY page_id, job_id
