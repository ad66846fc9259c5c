-- uses: position_records
WITH companies AS (
    SELECT country, state, company_name, count(DISTINCT source_uid) AS jobs,
        count(DISTINCT source_uid) FILTER (job_url_type = 'ATS') AS ats_jobs,
        count(DISTINCT source_uid) FILTER (job_url_type = 'Easy Apply') AS easy_jobs
    FROM position_records
    WHERE source_uid <> '' AND company_name NOT IN ('', 'unknown')
    GROUP BY ALL
)
SELECT country, state, company_name,
    row_number() OVER (PARTITION BY country, state ORDER BY jobs DESC, company_name)::INT AS rank,
    jobs, ats_jobs, easy_jobs
FROM companies
QUALIFY rank <= 5
