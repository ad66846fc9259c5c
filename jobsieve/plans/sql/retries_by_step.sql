-- uses: distinct_events
SELECT run_id, coalesce(nullif(step, ''), 'unknown') AS step, count(*) AS retries,
    row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, min(event_no))::INT AS rank,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM distinct_events
WHERE event = 'retry'
GROUP BY 1, 2
