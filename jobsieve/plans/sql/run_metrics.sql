-- uses: distinct_events
SELECT run_id, first(candidate_id ORDER BY event_no) AS candidate_id,
    strftime(min(ts), '%Y%m%d_%H%M%S') AS run_label,
    min(ts) AS started_at,
    max(ts) FILTER (closes) AS completed_at,
    (epoch_us(completed_at) - epoch_us(started_at) + 300000) // 600000 / 100 AS duration_minutes,
    count(*) FILTER (event = 'job_found') AS jobs_found,
    count(*) FILTER (event = 'job_saved') AS jobs_saved,
    count(*) FILTER (event = 'skipped_duplicate') AS skipped_duplicate,
    count(*) FILTER (event = 'skipped_easy_apply') AS skipped_easy_apply,
    count(*) FILTER (event = 'job_failed') AS jobs_failed,
    count(*) FILTER (event = 'page_visited') AS pages_visited,
    count(*) FILTER (event = 'scroll_attempt') AS scroll_attempts,
    count(*) FILTER (level = 'ERROR') AS errors,
    count(*) FILTER (level = 'WARNING') AS warnings
FROM distinct_events
GROUP BY run_id
