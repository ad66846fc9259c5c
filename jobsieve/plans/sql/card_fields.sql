WITH split AS (
    SELECT DISTINCT card_id, card_text, search_location,
        list_filter(
            [trim(line, :white_space) FOR line IN string_split(coalesce(card_text, ''), chr(10))],
            lambda line: line <> '' AND NOT regexp_matches(
                line,
                'Easy Apply|Promoted|Actively recruiting|Be an early applicant|'
                || '1 week ago|2 weeks ago|days ago|hours ago|Viewed'
            )
        ) AS lines,
        trim(string_split(company_text, chr(10))[1], :white_space) AS employer,
        coalesce(trim(string_split(location_text, chr(10))[1], :white_space), search_location)
            AS place
    FROM job_cards
)
SELECT card_id,
    lower(coalesce(lines[1], 'Unknown')) AS title,
    lower(CASE WHEN employer <> 'Unknown' THEN employer ELSE coalesce(lines[2], 'Unknown') END)
        AS company,
    lower(trim(
        CASE WHEN place IN (search_location, 'Unknown')
                AND NOT regexp_matches(lines[3], 'ago|Apply')
            THEN lines[3] ELSE place END,
        :white_space
    )) AS location,
    contains(coalesce(card_text, ''), 'Easy Apply') AS is_easy_apply,
    coalesce(
        list_filter(
            regexp_extract_all(search_location, '[\pL\pN_]+'),
            lambda word: regexp_full_match(word, '[0-9]{5,6}')
        )[1],
        lower(search_location)
    ) AS zipcode
FROM split
