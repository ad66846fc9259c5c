-- uses: card_job_ids
SELECT c.*, job_id, url, row_number() OVER (ORDER BY seen_at, card_id) AS seen_no
FROM (SELECT DISTINCT * FROM job_cards) c LEFT JOIN card_job_ids USING (card_id)
