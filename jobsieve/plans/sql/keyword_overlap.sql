-- uses: distinct_cards
WITH members AS (
    SELECT keyword, job_id, count(*) OVER (PARTITION BY keyword) AS jobs
    FROM (SELECT DISTINCT keyword, job_id FROM distinct_cards WHERE job_id IS NOT NULL)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.jobs AS jobs_a, b.jobs AS jobs_b,
    count(*) AS shared, count(*) / (a.jobs + b.jobs - count(*)) AS jaccard
FROM members a JOIN members b ON a.job_id = b.job_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.jobs, b.jobs
