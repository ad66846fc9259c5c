-- uses: distinct_cards, active_entries
WITH placed AS (
    SELECT *, min(distance)
        OVER (PARTITION BY run_id, candidate_id, keyword, search_location, job_id) AS nearest
    FROM distinct_cards
),
searches AS (
    SELECT run_id, candidate_id, keyword, search_location, distance,
        count(DISTINCT job_id) FILTER (distance = nearest) AS new_jobs
    FROM placed
    GROUP BY ALL
)
SELECT s.*,
    coalesce(sum(new_jobs) OVER (
        PARTITION BY run_id, candidate_id, keyword, search_location ORDER BY distance
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)::BIGINT AS jobs_before,
    coalesce(e.location_limit, 999) AS location_limit,
    jobs_before < coalesce(e.location_limit, 999) AS needed
FROM searches s LEFT JOIN active_entries e USING (candidate_id)
