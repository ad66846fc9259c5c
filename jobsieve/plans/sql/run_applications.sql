SELECT run_id,
    coalesce(first(candidate_id ORDER BY attempted_at, attempt_id), 'default') AS candidate_id,
    min(attempted_at) AS started_at, max(attempted_at) AS completed_at,
    count(DISTINCT attempt_id) FILTER (succeeded) AS applications_submitted,
    count(DISTINCT attempt_id) FILTER (NOT succeeded) AS applications_failed,
    last(proxy_used ORDER BY attempted_at, attempt_id) FILTER (proxy_used IS NOT NULL) AS proxy_used
FROM apply_attempts
GROUP BY run_id
