-- uses: distinct_events
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS total_errors
    FROM distinct_events
    WHERE level = 'ERROR'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_no DESC) <= 5
)
SELECT event_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY event_no)::INT AS turn, ts,
    coalesce(nullif(step, ''), 'unknown') AS step, left(coalesce(message, ''), 80) AS message,
    total_errors
FROM kept
