SELECT job_id, count(DISTINCT attempt_id) AS attempts,
    count(DISTINCT attempt_id) FILTER (succeeded) AS successes, max(attempted_at) AS last_attempt
FROM apply_attempts
WHERE attempted_at > TIMESTAMP '2025-02-12' AND job_id IS NOT NULL
GROUP BY job_id
