-- uses: screened_cards
WITH tested AS (
    SELECT c.*, search_limit, location_limit,
        CASE
            WHEN config_id IS NULL THEN 'inactive'
            WHEN job_id IS NULL THEN 'no_id'
            WHEN job_id IN (
                SELECT job_id FROM extracted_jobs
                WHERE date_extracted IS NULL OR date_extracted >= TIMESTAMP '2025-01-28'
            ) THEN 'known'
            WHEN NOT wanted THEN 'title_mismatch'
            WHEN blocked THEN 'blocked'
        END AS rejection
    FROM screened_cards c LEFT JOIN active_entries USING (candidate_id)
),
firsts AS (
    SELECT card_id, seen_no, distance, search_limit, location_limit,
        dense_rank() OVER (ORDER BY run_id, candidate_id, keyword, search_location) AS place
    FROM tested
    WHERE rejection IS NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seen_no) = 1
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY place, distance ORDER BY seen_no) > search_limit AS cut
    FROM firsts
),
limited AS (
    SELECT r.card_id,
        CASE WHEN r.cut THEN 'search_limit'
            WHEN count(*) FILTER (e.distance < r.distance AND e.seen_no < r.seen_no AND NOT e.cut)
                >= r.location_limit THEN 'location_limit'
            ELSE 'saved' END AS outcome
    FROM ranked r JOIN ranked e USING (place)
    GROUP BY r.card_id, r.cut, r.location_limit
)
SELECT card_id, job_id, coalesce(rejection, outcome, 'duplicate') AS verdict
FROM tested LEFT JOIN limited USING (card_id)
