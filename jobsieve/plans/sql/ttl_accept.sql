-- uses: distinct_cards
WITH RECURSIVE accepted AS (
    SELECT job_id, min(seen_no) AS seen_no, min(seen_at) AS seen_at, 1 AS acceptance
    FROM distinct_cards
    WHERE job_id IS NOT NULL
    GROUP BY job_id
    UNION ALL
    SELECT job_id, min(c.seen_no), min(c.seen_at), acceptance + 1
    FROM accepted a JOIN distinct_cards c USING (job_id)
    WHERE c.seen_at > a.seen_at + INTERVAL 72 HOURS
    GROUP BY job_id, acceptance
),
credited AS (
    SELECT c.*, max(acceptance) OVER (PARTITION BY c.job_id ORDER BY seen_no) AS acceptance
    FROM distinct_cards c LEFT JOIN accepted USING (seen_no)
    WHERE c.job_id IS NOT NULL
)
SELECT arg_min(card_id, seen_no) AS card_id, job_id, min(seen_at) AS seen_at, acceptance,
    count(*) - 1 AS suppressed
FROM credited
GROUP BY job_id, acceptance
