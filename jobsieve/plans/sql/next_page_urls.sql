-- uses: active_entries, filter_id_cache
WITH unfinished AS (
    SELECT run_id, candidate_id, keyword, search_location, distance, page_start + 25 AS next_start
    FROM job_cards
    QUALIFY pos >= 24 AND next_start < 1000 AND 1 = row_number() OVER (
        PARTITION BY run_id, candidate_id, keyword, search_location, distance
        ORDER BY page_start DESC, pos DESC
    )
),
cached AS (
    SELECT run_id, keyword, coalesce(title_ids, cached_title_ids) AS titles,
        coalesce(job_type_ids, cached_job_type_ids) AS job_types
    FROM result_pages JOIN filter_id_cache USING (page_id)
    QUALIFY 1 = row_number()
        OVER (PARTITION BY run_id, keyword ORDER BY fetched_at DESC, page_id DESC)
)
SELECT run_id, candidate_id, keyword, search_location, distance, next_start AS page_start, concat(
    'https://www.jobboard.example/jobs/search/?keywords=',
    format('{0}{1}{0}', if(length(keyword) < 4, '%22', ''), replace(keyword, ' ', '%20')),
    '&location=' || search_location,
    if(regexp_full_match(search_location, '[0-9]{5}'), ', United States', ''),
    if(regexp_full_match(search_location, '[0-9]{6}'), ', India', ''),
    format('&f_TPR={0}&start={1}&f_D={2}&distance={2}', timespan, next_start, distance),
    '&sortBy=DD&origin=JOB_SEARCH_PAGE_LOCATION_AUTOCOMPLETE&refresh=true',
    '&f_T=' || titles,
    '&f_JT=' || job_types
) AS url
FROM unfinished JOIN active_entries USING (candidate_id) LEFT JOIN cached USING (run_id, keyword)
