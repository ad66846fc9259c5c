-- uses: active_entries
WITH reach AS (
    SELECT *, [d FOR d IN buckets IF d <= max_distance] AS near FROM active_entries
)
SELECT candidate_id,
    row_number() OVER (PARTITION BY candidate_id ORDER BY k.n, l.n, d.n)::INT AS search_no,
    keyword, location, distance,
    coalesce(
        list_filter(
            regexp_extract_all(location, '[\pL\pN_]+'),
            lambda word: regexp_full_match(word, '[0-9]{5,6}')
        )[1],
        location
    ) AS zipcode
FROM reach,
    unnest(keywords) WITH ORDINALITY k(keyword, n),
    unnest(locations) WITH ORDINALITY l(location, n),
    unnest(if(len(near) > 0, near, [max_distance])) WITH ORDINALITY d(distance, n)
