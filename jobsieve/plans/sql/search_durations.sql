SELECT run_id, candidate_id, keyword, search_location, distance,
    count(DISTINCT page_id) AS pages, min(seen_at) AS started_at,
    (epoch_us(max(seen_at)) - epoch_us(min(seen_at))) // 1000000 AS seconds,
    max(seen_at) >= min(seen_at) + INTERVAL 1 HOUR AS out_of_time
FROM job_cards
GROUP BY ALL
