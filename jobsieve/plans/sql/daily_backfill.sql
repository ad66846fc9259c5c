-- uses: screened_cards
WITH RECURSIVE saves AS (
    SELECT job_id, NULL::BIGINT AS seen_no, max(date_extracted) AS saved_at, false AS again
    FROM (SELECT DISTINCT job_id FROM screened_cards) LEFT JOIN extracted_jobs USING (job_id)
    GROUP BY job_id
    UNION ALL
    SELECT job_id, min(c.seen_no), min(seen_at), saved_at IS NOT NULL
    FROM saves JOIN screened_cards c USING (job_id)
    WHERE eligible AND (saved_at IS NULL OR seen_at > saved_at + INTERVAL 72 HOURS)
    GROUP BY job_id, saved_at
)
SELECT seen_at::DATE AS day, count(*) AS cards, count(*) FILTER (eligible) AS eligible,
    count(saved_at) AS saved, count(*) FILTER (again) AS resaved
FROM screened_cards LEFT JOIN saves USING (seen_no)
GROUP BY day
