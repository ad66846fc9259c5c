-- uses: distinct_cards, title_filter, blocklist_hits
SELECT *, job_id IS NOT NULL AND wanted AND NOT blocked AS eligible
FROM (
    SELECT *,
        card_id IN (SELECT card_id FROM title_filter) AS wanted,
        card_id IN (SELECT card_id FROM blocklist_hits) AS blocked
    FROM distinct_cards
)
