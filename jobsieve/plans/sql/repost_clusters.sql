WITH RECURSIVE jobs AS (
    SELECT job_id, trim(coalesce(apply_url, ''), :white_space) AS link,
        [lower(trim(coalesce(t, ''), :white_space)) FOR t IN [title, company, location]] AS texts
    FROM extracted_jobs
    WHERE job_id <> ''
),
links AS (
    SELECT a.job_id, b.job_id AS other FROM jobs a JOIN jobs b USING (texts)
    WHERE NOT list_contains(texts, '')
    UNION
    SELECT a.job_id, b.job_id FROM jobs a JOIN jobs b USING (link)
    WHERE link <> '' AND NOT contains(link, 'jobboard.example')
),
reached AS (
    SELECT job_id, job_id AS origin FROM jobs
    UNION
    SELECT other, origin FROM reached JOIN links USING (job_id) WHERE origin < other
)
SELECT job_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY job_id
