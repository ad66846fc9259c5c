SELECT DISTINCT event_id, run_id,
    list_filter(
        ['invalid session', 'disconnected', 'no such window', 'browser_crash', 'retry_failed'],
        lambda phrase: contains(lower(message), phrase)
    )[1] AS marker,
    if(marker IS NULL, 'drop', 'retry') AS action
FROM run_events
WHERE level = 'ERROR'
