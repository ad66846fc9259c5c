-- uses: distinct_cards
SELECT attempt_id, count(DISTINCT card_id) AS sightings,
    arg_max(card_id, seen_no) AS card_id, arg_max(keyword, seen_no) AS keyword,
    (epoch_us(attempted_at) - epoch_us(min(seen_at))) // 1000000 AS wait_seconds
FROM apply_attempts a LEFT JOIN distinct_cards c
    ON a.candidate_id = c.candidate_id AND a.job_id = c.job_id AND seen_at <= attempted_at
GROUP BY attempt_id, attempted_at
