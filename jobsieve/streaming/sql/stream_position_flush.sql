-- uses: job_positions_derived
SELECT source_uid, title, company_name, location, country, job_url, status,
    first_value(job_url_type) OVER (PARTITION BY source_uid ORDER BY landed_at DESC, card_id DESC)
        AS job_url_type,
    landed_at AS created_at,
    max(landed_at) OVER (PARTITION BY source_uid) AS updated_at
FROM job_positions_derived JOIN distinct_cards USING (card_id)
QUALIFY row_number() OVER (PARTITION BY source_uid ORDER BY landed_at, card_id) = 1
