-- uses: distinct_events
WITH runs AS (
    SELECT run_id, first(schedule_id ORDER BY event_no) AS schedule_id, min(ts) AS started_at,
        max(event_no) FILTER (closes) AS event_no, count(*) FILTER (event = 'job_saved') AS saved
    FROM distinct_events
    GROUP BY run_id
)
SELECT r.run_id, r.schedule_id, workflow_id,
    CASE WHEN event IS NULL THEN 'running' WHEN event = 'run_error' THEN 'failed'
        ELSE 'success' END AS status,
    started_at, ts AS finished_at,
    CASE status WHEN 'success' THEN saved WHEN 'failed' THEN 0 END AS records_processed,
    CASE event
        WHEN 'run_interrupted' THEN 'Interrupted by user (Ctrl+C) - Marked as Success'
        WHEN 'run_error' THEN nullif(left(message, 250), '')
    END AS error_summary
FROM runs r LEFT JOIN schedules USING (schedule_id) LEFT JOIN distinct_events USING (event_no)
