-- uses: distinct_cards
SELECT job_id, count(*) AS sightings, count(DISTINCT candidate_id) AS candidates,
    min(seen_at) AS first_seen
FROM distinct_cards ANTI JOIN extracted_jobs USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY job_id
