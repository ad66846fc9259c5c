-- uses: distinct_cards
SELECT DISTINCT attempt_id, card_id, a.job_id,
    (epoch_us(attempted_at) - epoch_us(seen_at)) // 1000000 AS gap_seconds
FROM apply_attempts a LEFT JOIN distinct_cards c
    ON a.run_id = c.run_id AND a.job_id = c.job_id
    AND seen_at BETWEEN attempted_at - INTERVAL 24 HOURS AND attempted_at
