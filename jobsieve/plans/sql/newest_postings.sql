WITH latest AS (
    SELECT * FROM extracted_jobs
    WHERE job_id <> '' AND date_extracted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY date_extracted DESC, id) = 1
)
SELECT job_id, row_number() OVER (ORDER BY date_extracted DESC, job_id)::INT AS rank,
    title, company, url, date_extracted
FROM latest
QUALIFY rank <= 15
