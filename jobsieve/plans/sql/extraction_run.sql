-- uses: card_verdicts, job_positions_derived
SELECT v.job_id, card_id, candidate_id, seen_at AS date_extracted,
    title, company_name, location, city, state, zip, country, job_url, job_url_type
FROM card_verdicts v JOIN distinct_cards USING (card_id) JOIN job_positions_derived USING (card_id)
WHERE verdict = 'saved'
