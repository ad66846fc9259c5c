-- uses: distinct_cards
WITH RECURSIVE arrivals AS (
    SELECT card_id, job_id, seen_at, landed_at, row_number() OVER (ORDER BY landed_at, card_id) AS n
    FROM distinct_cards
    WHERE job_id IS NOT NULL
),
accepted AS (
    SELECT job_id, min(n) AS n, arg_min(seen_at, n) AS seen_at FROM arrivals GROUP BY job_id
    UNION ALL
    SELECT job_id, min(c.n), arg_min(c.seen_at, c.n)
    FROM accepted a JOIN arrivals c USING (job_id)
    WHERE c.n > a.n AND c.seen_at > a.seen_at + INTERVAL 72 HOURS
    GROUP BY job_id
)
SELECT card_id, job_id, seen_at, landed_at FROM arrivals SEMI JOIN accepted USING (n)
