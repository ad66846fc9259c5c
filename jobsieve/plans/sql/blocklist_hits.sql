-- uses: active_entries
SELECT card_id, candidate_id, first(word ORDER BY word_no) AS blocked_by
FROM job_cards JOIN (
    SELECT candidate_id, word, word_no
    FROM active_entries, unnest(block_words) WITH ORDINALITY w(word, word_no)
) USING (candidate_id)
WHERE contains(lower(replace(card_text, chr(10), ' ')), lower(word))
GROUP BY card_id, candidate_id
