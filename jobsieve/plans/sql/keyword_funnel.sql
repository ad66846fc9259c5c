-- uses: card_verdicts
SELECT keyword, count(*) AS cards,
    count(*) FILTER (verdict = 'inactive') AS inactive,
    count(*) FILTER (verdict = 'no_id') AS no_id,
    count(*) FILTER (verdict = 'known') AS known,
    count(*) FILTER (verdict = 'title_mismatch') AS title_mismatch,
    count(*) FILTER (verdict = 'blocked') AS blocked,
    count(*) FILTER (verdict = 'duplicate') AS duplicate,
    count(*) FILTER (verdict IN ('search_limit', 'location_limit')) AS over_limit,
    count(*) FILTER (verdict = 'saved') AS saved,
    saved / cards AS save_rate
FROM card_verdicts JOIN distinct_cards USING (card_id)
GROUP BY keyword
