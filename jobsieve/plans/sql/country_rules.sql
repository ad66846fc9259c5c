SELECT zipcode, location, count(*) AS jobs,
    CASE
        WHEN regexp_full_match(trim(zipcode, :white_space), '[0-9]{5}') THEN 'zip'
        WHEN zipcode ILIKE '%india%' OR location ILIKE '%india%' THEN 'india'
        WHEN location ILIKE '%united states%' OR location ILIKE '%usa%' THEN 'usa'
        WHEN location ILIKE '%remote%' THEN 'remote'
        ELSE 'default'
    END AS api_basis,
    if(api_basis = 'india', 'India', 'USA') AS api_country,
    if(length(zipcode) = 5, 'USA', 'India') AS table_country,
    CASE
        WHEN regexp_full_match(zipcode, '[0-9]{5}') THEN 'USA'
        WHEN regexp_full_match(zipcode, '[0-9]{6}') THEN 'India'
    END AS search_country,
    api_country = table_country AND coalesce(search_country = api_country, true) AS agree
FROM (
    SELECT coalesce(zipcode, '') AS zipcode, coalesce(location, '') AS location FROM extracted_jobs
)
GROUP BY zipcode, location
