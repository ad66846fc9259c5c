WITH ours AS (
    SELECT job_id, [lower(trim(coalesce(t, ''), :white_space)) FOR t IN [title, company]] AS saved
    FROM extracted_jobs
    WHERE job_id <> ''
    QUALIFY row_number()
        OVER (PARTITION BY job_id ORDER BY date_extracted DESC NULLS LAST, id DESC) = 1
),
theirs AS (
    SELECT source_uid AS job_id, status,
        [lower(trim(coalesce(t, ''), :white_space)) FOR t IN [title, company_name]] AS held
    FROM job_positions
    WHERE source = 'board'
)
SELECT job_id,
    CASE WHEN held IS NULL THEN 'missing_in_backend' WHEN saved IS NULL THEN 'backend_only'
        WHEN saved = held THEN 'same' ELSE 'differs' END AS outcome,
    status AS backend_status
FROM ours FULL JOIN theirs USING (job_id)
