WITH chosen AS (
    SELECT * REPLACE (coalesce(candidate_id, 'unknown') AS candidate_id),
        [k FOR k IN keywords IF k <> ''] AS own_keywords,
        [l FOR l IN locations IF l <> ''] AS own_locations,
        [trim(k, :white_space) FOR k IN string_split(coalesce(settings.default_keywords, ''), ',')]
            AS default_keywords,
        [trim(w, :white_space) FOR w IN string_split(coalesce(settings.blacklist_words, ''), ',')]
            AS listed_words,
        coalesce(nullif(settings.search_timespan, ''), '24h') AS written_timespan
    FROM candidate_configs c
    WHERE run_extract
    QUALIFY row_number()
        OVER (PARTITION BY coalesce(c.candidate_id, 'unknown') ORDER BY config_id) = 1
)
SELECT candidate_id, config_id, workflow_id,
    if(len(own_keywords) > 0, own_keywords, [k FOR k IN default_keywords IF k <> '']) AS keywords,
    list_transform(
        if(len(own_locations) > 0, own_locations,
            [coalesce(nullif(settings.default_location, ''), 'United States')]),
        lambda l: trim(l, :white_space)
    ) AS locations,
    coalesce(nullif(distance_miles, 0), nullif(settings.distance_miles, 0), 50) AS max_distance,
    CASE
        WHEN lower(written_timespan) IN ('24h', '24 hours', '1d') THEN 'r86400'
        WHEN lower(written_timespan) IN ('7d', '7 days', '1 week') THEN 'r604800'
        ELSE written_timespan
    END AS timespan,
    coalesce(settings.total_run_limit, 9999) AS search_limit,
    coalesce(settings.jobs_per_location_limit, 999) AS location_limit,
    coalesce(settings.distance_buckets, [5, 10, 25, 50, 100]) AS buckets,
    coalesce([f FOR f IN title_filters IF f <> ''], []) AS title_filters,
    [w FOR w IN listed_words IF w <> ''] AS block_words
FROM chosen
