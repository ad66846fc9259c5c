-- uses: search_plan
SELECT candidate_id, keyword, location, distance,
    CASE WHEN count(search_no) = 0 THEN 'unplanned' WHEN count(card_id) = 0 THEN 'no_cards'
        ELSE 'covered' END AS status,
    count(DISTINCT run_id) AS runs, count(DISTINCT card_id) AS cards, max(seen_at) AS last_seen
FROM (
    SELECT * FROM search_plan
    UNION ALL BY NAME
    SELECT *, search_location AS location FROM job_cards
)
GROUP BY candidate_id, keyword, location, distance
