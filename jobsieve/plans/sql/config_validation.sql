WITH entries AS (
    SELECT config_id, workflow_id, [
        ('missing_id', 'error', trim(coalesce(candidate_id, ''), :white_space) = ''),
        ('no_keywords', 'error', trim(
            concat(array_to_string(keywords, ''), replace(settings.default_keywords, ',', '')),
            :white_space
        ) = ''),
        ('unusual_distance', 'warning',
            coalesce(nullif(distance_miles, 0), nullif(settings.distance_miles, 0), 50)
            NOT BETWEEN 1 AND 100),
        ('no_login', 'info', trim(coalesce(username, ''), :white_space) = ''
            OR trim(coalesce(password, ''), :white_space) = '' OR password = '*****'),
        ('dry_run', 'info', settings.dry_run)
    ]::STRUCT(finding TEXT, severity TEXT, applies BOOLEAN)[] AS checks
    FROM candidate_configs
)
SELECT config_id, finding, workflow_id, severity
FROM (SELECT config_id, workflow_id, unnest(checks, recursive := true) FROM entries)
WHERE applies
