-- uses: form_answers
SELECT question, answer, attempt_id, attempted_at AS saved_at,
    count(*) OVER (PARTITION BY question) AS saves
FROM form_answers
QUALIFY row_number()
    OVER (PARTITION BY question ORDER BY attempted_at DESC, attempt_id DESC, pos DESC) = 1
