WITH parsed AS (
    SELECT line_id, log_file, line,
        regexp_extract(
            line,
            '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:[0-5]\d) '
            || '(DEBUG|INFO|WARNING|ERROR|CRITICAL) +'
            || '(?:job_id=([^ ]+) )?(?:step=([^ ]+) )?(?:event=([^ ]+) )?'
            || '(?:exception_type=([^ ]+) )?message=(.*)',
            ['ts', 'level', 'job_id', 'step', 'event', 'exception_type', 'message']
        ) AS head,
        CASE WHEN head['ts'] >= '0001' THEN try_cast(head['ts'] AS TIMESTAMP) END AS ts
    FROM (SELECT DISTINCT line_id, log_file, coalesce(line, '') AS line FROM log_lines)
),
entries AS (
    SELECT entry AS line_id, count(*)::INT AS line_count,
        string_agg(if(ts IS NULL, line, head.message), chr(10) ORDER BY lines.line_id) AS message
    FROM (
        SELECT *, max(line_id) FILTER (ts IS NOT NULL) OVER (PARTITION BY log_file ORDER BY line_id)
            AS entry
        FROM parsed
    ) lines
    GROUP BY entry
)
SELECT line_id, log_file, ts, head.level AS level, nullif(head.job_id, '') AS job_id,
    nullif(head.step, '') AS step, nullif(head.event, '') AS event,
    nullif(head.exception_type, '') AS exception_type, message, line_count
FROM parsed JOIN entries USING (line_id)
