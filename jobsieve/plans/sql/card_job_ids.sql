WITH links AS (
    SELECT card_id, unnest(hrefs) AS href, generate_subscripts(hrefs, 1) AS link_no FROM job_cards
),
hits AS (
    SELECT card_id, 0 AS link_no, 0 AS preference, 'attribute' AS found_by,
        regexp_extract(attr_id, '^[0-9]+$') AS job_id
    FROM job_cards
    UNION ALL
    SELECT card_id, link_no, 1, 'view', regexp_extract(href, '/view/([0-9]+)', 1) FROM links
    UNION ALL
    SELECT card_id, link_no, 2, 'parameter', regexp_extract(href, 'currentJobId=([0-9]+)', 1)
    FROM links
    UNION ALL
    SELECT card_id, link_no, 3, 'suffix', regexp_extract(split_part(href, '?', 1), '-([0-9]+)$', 1)
    FROM links
)
SELECT card_id, job_id, found_by, 'https://www.jobboard.example/jobs/view/' || job_id AS url
FROM hits
WHERE job_id <> ''
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY link_no, preference) = 1
