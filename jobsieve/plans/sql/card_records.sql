-- uses: distinct_cards, card_fields, card_apply_urls
SELECT c.job_id AS id, c.job_id, url, apply_url, title, company, location, zipcode,
    seen_at AS date_extracted, candidate_id, is_easy_apply, card_id
FROM distinct_cards c JOIN card_fields USING (card_id) JOIN card_apply_urls USING (card_id)
