-- uses: url_types
WITH applied AS (
    SELECT 'board' AS source, job_id AS source_uid,
        coalesce(title, 'Unknown') AS title, coalesce(company, 'Unknown') AS company_name,
        coalesce(location, '') AS location,
        if(contains(location, ','), trim(split_part(location, ',', 1), :white_space), '') AS city,
        if(contains(location, ','), trim(split_part(location, ',', 2), :white_space), '') AS state,
        coalesce(zipcode, '') AS zip, if(length(zipcode) = 5, 'USA', 'India') AS country,
        coalesce(nullif(apply_url, ''), url, '') AS job_url, 'open' AS status,
        TIMESTAMP '2025-01-31' AS created_at, TIMESTAMP '2025-01-31' AS updated_at,
        first_value(job_url_type)
            OVER (PARTITION BY job_id ORDER BY date_extracted DESC NULLS LAST, id DESC)
            AS job_url_type
    FROM extracted_jobs JOIN url_types USING (id)
    WHERE job_id <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY date_extracted NULLS FIRST, id) = 1
)
SELECT *, 'inserted' AS change FROM applied ANTI JOIN job_positions USING (source, source_uid)
UNION ALL BY NAME
SELECT *, 'kept' AS change FROM job_positions ANTI JOIN applied USING (source, source_uid)
UNION ALL BY NAME
SELECT p.* REPLACE (a.status AS status, a.updated_at AS updated_at, a.job_url_type AS job_url_type),
    'updated' AS change
FROM job_positions p JOIN applied a ON p.source = a.source AND p.source_uid = a.source_uid
