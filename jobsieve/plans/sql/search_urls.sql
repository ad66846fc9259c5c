-- uses: search_plan
SELECT candidate_id, search_no, format(
    'https://www.jobboard.example/jobs/search/?keywords={0}{1}{0}&location={2}{3}&f_TPR={4}&start=0'
    || '&f_D={5}&distance={5}&sortBy=DD&origin=JOB_SEARCH_PAGE_LOCATION_AUTOCOMPLETE&refresh=true',
    if(length(keyword) < 4, '%22', ''),
    replace(keyword, ' ', '%20'),
    location,
    CASE
        WHEN regexp_full_match(location, '[0-9]{5}') THEN ', United States'
        WHEN regexp_full_match(location, '[0-9]{6}') THEN ', India'
        ELSE ''
    END,
    timespan,
    distance
) AS url
FROM search_plan JOIN active_entries USING (candidate_id)
