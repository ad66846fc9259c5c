-- uses: distinct_events
SELECT run_id,
    count(*) FILTER (event = 'attempted') AS attempted,
    count(*) FILTER (event = 'submitted') AS submitted,
    count(*) FILTER (event = 'skipped') AS skipped,
    count(*) FILTER (event = 'failed') AS failed,
    count(*) - attempted - submitted - skipped - failed AS "unknown",
    coalesce(
        string_agg(DISTINCT event, '|' ORDER BY event)
            FILTER (event NOT IN ('attempted', 'submitted', 'skipped', 'failed')),
        ''
    ) AS unknown_names
FROM distinct_events
WHERE step = 'apply'
GROUP BY run_id
