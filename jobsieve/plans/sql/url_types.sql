-- uses: job_positions_derived
SELECT id, authority, job_url_type FROM job_positions_derived WHERE card_id IS NULL
