-- uses: distinct_cards
WITH buttons AS (
    SELECT card_id, job_id, url, apply_button.href AS href, apply_button.opened_url AS opened_url,
        CASE
            WHEN contains(card_text, 'Easy Apply') THEN 'easy'
            WHEN apply_button IS NULL THEN 'no_button'
            WHEN href <> '' THEN 'href'
            WHEN starts_with(opened_url, 'http') THEN 'opened'
            ELSE 'click_failed'
        END AS how,
        list_filter(
            string_split(regexp_extract(split_part(href, '#', 1), '(?s)\?(.*)', 1), '&'),
            lambda pair: pair LIKE 'url=_%'
        )[1][5:] AS target
    FROM distinct_cards
    WHERE job_id IS NOT NULL
)
SELECT card_id, job_id, how,
    CASE
        WHEN how = 'opened' THEN opened_url
        WHEN how <> 'href' THEN url
        WHEN target IS NULL OR NOT contains(href, 'jobboard.example/redir/redirect') THEN href
        ELSE url_decode(url_decode(replace(target, '+', ' ')))
    END AS apply_url
FROM buttons
