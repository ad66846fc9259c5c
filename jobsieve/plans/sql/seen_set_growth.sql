-- uses: distinct_cards
WITH sighted AS (
    SELECT DISTINCT job_id, seen_at::DATE AS day FROM distinct_cards WHERE job_id IS NOT NULL
),
known AS (
    SELECT * FROM sighted
    UNION ALL
    SELECT job_id, DATE '-infinity' FROM extracted_jobs WHERE job_id <> ''
),
sizes AS (
    SELECT day, count(*) AS jobs,
        (SELECT count(DISTINCT job_id) FROM known WHERE known.day < sighted.day) AS size_before,
        (SELECT count(DISTINCT job_id) FROM known WHERE known.day <= sighted.day) AS set_size
    FROM sighted
    GROUP BY day
)
SELECT day, jobs, set_size - size_before AS added, set_size FROM sizes
