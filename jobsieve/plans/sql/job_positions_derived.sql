-- uses: card_records
-- The position record of every history row (card_id is null) and of every card.
WITH jobs AS (
    SELECT * FROM extracted_jobs UNION ALL BY NAME SELECT * FROM card_records
),
tidy AS (
    SELECT *,
        lower(trim(coalesce(location, ''), :white_space)) AS place,
        trim(coalesce(zipcode, ''), :white_space) AS searched,
        lower(regexp_extract(
            coalesce(apply_url, ''), '^[ \t]*([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2
        )) AS authority,
        CASE WHEN apply_url <> '' AND NOT contains(apply_url, 'jobboard.example/jobs/view')
            THEN apply_url ELSE coalesce(url, '') END AS link
    FROM jobs
)
SELECT id, card_id, authority,
    lower(trim(coalesce(title, 'Unknown'), :white_space)) AS title,
    lower(trim(coalesce(company, 'Unknown'), :white_space)) AS company_name,
    place AS location,
    if(contains(place, ','), trim(split_part(place, ',', 1), :white_space), '') AS city,
    trim(split_part(place, ',', 2), :white_space) AS state,
    coalesce(
        CASE WHEN regexp_full_match(searched, '[0-9]+') THEN searched END,
        list_filter(
            regexp_extract_all(place, '[\pL\pN_]+'),
            lambda word: regexp_full_match(word, '[0-9]{5}')
        )[1],
        ''
    ) AS zip,
    CASE
        WHEN regexp_full_match(searched, '[0-9]{5}') THEN 'USA'
        WHEN searched ILIKE '%india%' OR place LIKE '%india%' THEN 'India'
        ELSE 'USA'
    END AS country,
    link AS job_url,
    link AS apply_url,
    'board' AS source,
    coalesce(job_id, '') AS source_uid,
    coalesce(job_id, '') AS source_job_id,
    'open' AS status,
    CASE
        WHEN is_easy_apply THEN 'Easy Apply'
        WHEN coalesce(tidy.apply_url, '') = '' THEN 'Unknown'
        WHEN regexp_matches(
            authority, '(applyhub|hiredesk|talentgate)\.example|(staffport|recruitbay)\.test'
        ) THEN 'ATS'
        WHEN contains(authority, 'jobboard.example') THEN 'Board Login Required'
        ELSE 'Company Website'
    END AS job_url_type
FROM tidy
