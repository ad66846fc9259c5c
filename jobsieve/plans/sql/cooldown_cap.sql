WITH RECURSIVE successes AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempted_at, attempt_id) AS n
    FROM (SELECT DISTINCT attempt_id, run_id, attempted_at FROM apply_attempts WHERE succeeded)
),
walk AS (
    SELECT attempt_id, run_id, n, 'allowed' AS decision, 1 AS allowed_so_far,
        attempted_at AS allowed_at
    FROM successes
    WHERE n = 1
    UNION ALL
    SELECT s.attempt_id, s.run_id, s.n,
        CASE WHEN allowed_so_far >= 10 THEN 'over_cap'
            WHEN attempted_at < allowed_at + INTERVAL 90 SECONDS THEN 'cooling_down'
            ELSE 'allowed' END AS verdict,
        allowed_so_far + (verdict = 'allowed')::INT,
        if(verdict = 'allowed', attempted_at, allowed_at)
    FROM walk JOIN successes s ON s.run_id = walk.run_id AND s.n = walk.n + 1
)
SELECT attempt_id, run_id, decision, allowed_so_far FROM walk
