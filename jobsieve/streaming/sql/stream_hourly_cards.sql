SELECT date_trunc('hour', seen_at) AS hour_start, keyword, count(*) AS cards,
    count(*) FILTER (contains(card_text, 'Easy Apply')) AS easy_cards,
    count(*) FILTER (landed_at > seen_at + INTERVAL 1 HOUR) AS late_cards
FROM (SELECT DISTINCT * FROM job_cards)
GROUP BY hour_start, keyword
