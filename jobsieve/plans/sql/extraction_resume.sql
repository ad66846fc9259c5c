-- uses: extraction_run
SELECT job_id, title, company_name AS company, job_url_type,
    date_trunc('second', date_extracted) AS date_extracted,
    if(date_extracted < TIMESTAMP '2025-02-07', 1, 2) AS sitting
FROM extraction_run
