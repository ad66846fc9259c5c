-- uses: job_positions_derived
SELECT * EXCLUDE (card_id, authority) FROM job_positions_derived WHERE card_id IS NULL
