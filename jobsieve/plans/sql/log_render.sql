SELECT DISTINCT event_id, ts::DATE AS day,
    format('{} {:<7} ', strftime(ts, '%Y-%m-%d %H:%M:%S'), level)
    || if(job_id <> '', 'job_id=' || job_id || ' ', '')
    || if(step <> '', 'step=' || step || ' ', '')
    || if(event <> '', 'event=' || event || ' ', '')
    || if(exception_type <> '', 'exception_type=' || exception_type || ' ', '')
    || 'message=' || coalesce(message, '') AS line
FROM run_events
