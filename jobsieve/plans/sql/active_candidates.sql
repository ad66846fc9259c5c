-- uses: active_entries
SELECT candidate_id, config_id, workflow_id,
    coalesce(array_to_string(keywords, '|'), '') AS keywords,
    array_to_string(locations, '|') AS locations,
    max_distance, timespan, search_limit, location_limit
FROM active_entries
