-- uses: distinct_events, error_triage
WITH marked AS (
    SELECT candidate_id, ts, event_no, action,
        ts > lag(ts) OVER (PARTITION BY candidate_id ORDER BY event_no) + INTERVAL 60 SECONDS
            AS starts
    FROM distinct_events JOIN error_triage USING (event_id)
)
SELECT candidate_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS errors,
    count(*) FILTER (action = 'retry') AS retryable
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY candidate_id ORDER BY event_no) AS burst
    FROM marked
)
GROUP BY candidate_id, burst
HAVING count(*) >= 3
