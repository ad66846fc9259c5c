WITH RECURSIVE chain AS (
    SELECT id, apply_url AS link, 0 AS hops FROM extracted_jobs WHERE apply_url <> ''
    UNION ALL
    SELECT id,
        url_decode(replace(list_filter(
            string_split(regexp_extract(split_part(link, '#', 1), '(?s)\?(.*)', 1), '&'),
            lambda pair: pair LIKE 'url=_%'
        )[1][5:], '+', ' ')),
        hops + 1
    FROM chain
    WHERE link IS NOT NULL
)
SELECT id, arg_max(link, hops) AS final_url, max(hops) AS hops
FROM chain
WHERE link IS NOT NULL
GROUP BY id
