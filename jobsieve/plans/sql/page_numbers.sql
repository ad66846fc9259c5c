SELECT id, candidate_id, (n // 25 + 1)::INT AS page, (n // 25 * 25)::INT AS page_start,
    (n % 25)::INT AS pos
FROM (
    SELECT *, row_number()
        OVER (PARTITION BY candidate_id ORDER BY date_extracted DESC NULLS LAST, id) - 1 AS n
    FROM extracted_jobs
)
WHERE n < 1000
