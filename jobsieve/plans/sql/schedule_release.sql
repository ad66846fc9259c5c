WITH live AS (
    SELECT schedule_id
    FROM schedule_locks
    QUALIFY row_number() OVER (PARTITION BY schedule_id ORDER BY locked_at DESC, lock_id DESC) = 1
        AND unlocked_at IS NULL AND locked_at >= '2025-01-30 18:00:00'
)
SELECT * REPLACE (0 AS is_running, '2025-01-31 00:00:00' AS next_run_at)
FROM (SELECT * FROM schedules ANTI JOIN live USING (schedule_id) WHERE is_running = 1)
