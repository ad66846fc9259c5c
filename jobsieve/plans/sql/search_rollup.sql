-- uses: distinct_cards
SELECT 4 - bit_count(grouping(candidate_id, keyword, search_location, distance))::INT AS depth,
    candidate_id, keyword, search_location, distance,
    count(*) AS cards, count(DISTINCT job_id) AS jobs, count(job_id) FILTER (is_first) AS new_jobs
FROM (SELECT *, seen_no = min(seen_no) OVER (PARTITION BY job_id) AS is_first FROM distinct_cards)
GROUP BY ROLLUP (candidate_id, keyword, search_location, distance)
HAVING count(*) > 0
