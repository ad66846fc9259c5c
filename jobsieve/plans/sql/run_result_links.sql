-- uses: card_apply_urls, distinct_cards
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY min(seen_no)) AS link_no,
    c.job_id, arg_min(apply_url, seen_no) AS apply_url
FROM distinct_cards c JOIN card_apply_urls USING (card_id)
GROUP BY run_id, c.job_id
