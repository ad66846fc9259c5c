-- uses: due_schedules
WITH sums AS (
    SELECT *, schedule_id IN (SELECT schedule_id FROM due_schedules WHERE NOT locked) AS advanced,
        try(TIMESTAMP '2025-01-31' + coalesce(interval_value, 1) * CASE frequency
            WHEN 'weekly' THEN INTERVAL 7 DAYS WHEN 'monthly' THEN INTERVAL 1 MONTH
            ELSE INTERVAL 1 DAY END) AS next_run
    FROM schedules
)
SELECT schedule_id, advanced,
    CASE WHEN NOT advanced THEN next_run_at
        WHEN year(next_run) BETWEEN 1 AND 9999 THEN strftime(next_run, '%Y-%m-%d %H:%M:%S')
    END AS next_run_at,
    if(advanced, '2025-01-31 00:00:00', last_run_at) AS last_run_at,
    if(advanced, 0, is_running) AS is_running
FROM sums
