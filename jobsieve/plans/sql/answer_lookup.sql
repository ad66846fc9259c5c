-- uses: form_answers
SELECT attempt_id, pos, question, held IS NOT NULL AS found, held.answer AS stored_answer,
    held IS NOT NULL AND held.answer IS NOT DISTINCT FROM answer AS unchanged
FROM (
    SELECT *, max({'time': attempted_at, 'id': attempt_id, 'pos': pos, 'answer': answer}) OVER (
        PARTITION BY question ORDER BY attempted_at, attempt_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS held
    FROM form_answers
)
