SELECT *, row_number() OVER (ORDER BY ts, event_id) AS event_no,
    event IN ('run_ok', 'run_interrupted', 'run_error') AS closes
FROM (SELECT DISTINCT * FROM run_events)
