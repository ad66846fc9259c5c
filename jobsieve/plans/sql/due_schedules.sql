SELECT workflow_id, schedule_id,
    CASE WHEN
        regexp_full_match(next_run_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
        AND next_run_at >= '0001' THEN try_cast(next_run_at AS TIMESTAMP) END AS next_run,
    coalesce(is_running = 1, false) AS locked
FROM schedules
WHERE workflow_id IS NOT NULL AND (next_run > TIMESTAMP '2025-01-31') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY schedule_id) = 1
