-- uses: card_apply_urls
WITH failed AS (
    SELECT c.job_id, if(how = 'no_button', 'no_apply', how) AS reason,
        count(*) OVER (PARTITION BY c.job_id, how) AS failures, card_id, page_id, seen_at
    FROM distinct_cards c JOIN card_apply_urls USING (card_id)
    WHERE how IN ('no_button', 'click_failed')
    QUALIFY row_number() OVER (PARTITION BY c.job_id, how ORDER BY seen_no) = 1
)
SELECT *, reason || '_' || job_id || '_' || strftime(seen_at, '%Y%m%d_%H%M%S') AS capture_name,
    (SELECT max(length(html))::INT FROM result_pages p WHERE p.page_id = failed.page_id)
        AS html_chars
FROM failed
