-- uses: whole_word_hits
SELECT card_id, candidate_id, first(f.phrase ORDER BY filter_no) AS matched_filter
FROM job_cards
JOIN filter_phrases f USING (candidate_id)
LEFT JOIN whole_word_hits h ON h.text = card_text AND h.phrase = f.phrase
WHERE f.phrase IS NULL OR h.phrase IS NOT NULL
GROUP BY card_id, candidate_id
