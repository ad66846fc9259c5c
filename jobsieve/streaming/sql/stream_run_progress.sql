-- uses: distinct_events
SELECT run_id,
    CASE last(event ORDER BY event_no) FILTER (closes)
        WHEN 'run_ok' THEN 'success' WHEN 'run_interrupted' THEN 'interrupted'
        WHEN 'run_error' THEN 'failed' ELSE 'running'
    END AS status,
    min(ts) AS first_ts, max(ts) AS last_ts, last(step ORDER BY event_no) AS last_step,
    count(*) FILTER (event = 'page_visited') AS pages,
    count(*) FILTER (event = 'job_saved') AS saved,
    count(*) FILTER (level = 'ERROR') AS errors
FROM distinct_events
GROUP BY run_id
