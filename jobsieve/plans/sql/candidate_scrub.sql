SELECT origin, row_key, candidate_id, name, username, '' AS password,
    coalesce(original.password NOT IN ('', '*****'), false) AS had_password
FROM (
    SELECT 'cache' AS origin, candidate_id AS row_key, * FROM candidate_cache
    UNION ALL BY NAME
    SELECT 'config' AS origin, config_id::TEXT AS row_key, * FROM candidate_configs
) original
