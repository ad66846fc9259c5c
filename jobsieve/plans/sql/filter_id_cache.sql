SELECT page_id, title_ids, job_type_ids,
    lag(title_ids IGNORE NULLS) OVER pages AS cached_title_ids,
    lag(job_type_ids IGNORE NULLS) OVER pages AS cached_job_type_ids
FROM (
    SELECT DISTINCT page_id, run_id, keyword, fetched_at,
        nullif(regexp_extract(url, '[?&]f_T=([^&]+)', 1), '') AS title_ids,
        nullif(regexp_extract(url, '[?&]f_JT=([^&]+)', 1), '') AS job_type_ids
    FROM result_pages
)
WINDOW pages AS (PARTITION BY run_id, keyword ORDER BY fetched_at, page_id)
