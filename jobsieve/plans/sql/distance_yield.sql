-- uses: distinct_cards
WITH placed AS (
    SELECT *, (run_id, candidate_id, keyword, search_location) AS place,
        min(distance) OVER (PARTITION BY place, job_id) AS nearest
    FROM distinct_cards
)
SELECT distance, count(DISTINCT place) AS searches, count(DISTINCT page_id) AS pages,
    count(DISTINCT (place, job_id)) FILTER (job_id IS NOT NULL) AS jobs,
    count(DISTINCT (place, job_id)) FILTER (job_id IS NOT NULL AND distance = nearest) AS added,
    added / pages AS added_per_page
FROM placed
GROUP BY distance
