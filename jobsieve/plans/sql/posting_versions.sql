-- uses: card_records
WITH marked AS (
    SELECT *, [title, company, location] IS DISTINCT FROM lag([title, company, location])
        OVER (PARTITION BY job_id ORDER BY date_extracted, card_id) AS changed
    FROM card_records
    WHERE title <> 'unknown'
),
numbered AS (
    SELECT *,
        sum(changed::INT) OVER (PARTITION BY job_id ORDER BY date_extracted, card_id)::INT
            AS version
    FROM marked
)
SELECT job_id, version, title, company, location, min(date_extracted) AS valid_from,
    lead(min(date_extracted)) OVER (PARTITION BY job_id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY job_id, version, title, company, location
