-- uses: card_records
SELECT * EXCLUDE (card_id),
    if(id IN (SELECT id FROM extracted_jobs), 'replaced', 'inserted') AS change
FROM card_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_extracted DESC, card_id DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS change FROM extracted_jobs WHERE id NOT IN (SELECT id FROM card_records)
