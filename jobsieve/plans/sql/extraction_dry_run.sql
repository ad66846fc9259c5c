-- uses: card_verdicts, card_apply_urls
WITH saved AS (
    SELECT v.job_id, how FROM card_verdicts v JOIN card_apply_urls USING (card_id)
    WHERE verdict = 'saved'
),
expired AS (SELECT id FROM extracted_jobs WHERE date_extracted < TIMESTAMP '2025-01-28')
SELECT 'history_purged' AS effect, count(*) AS row_count FROM expired
UNION ALL
SELECT 'history_after', count(*)
FROM ((SELECT id FROM extracted_jobs EXCEPT SELECT id FROM expired) UNION SELECT job_id FROM saved)
UNION ALL
SELECT 'easy_apply', count(*) FROM saved WHERE how = 'easy'
UNION ALL
SELECT 'non_easy_apply', count(*) FROM saved WHERE how <> 'easy'
UNION ALL
SELECT 'dead_letters', count(*) FROM saved WHERE how IN ('no_button', 'click_failed')
