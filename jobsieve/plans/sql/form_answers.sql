SELECT DISTINCT attempt_id, attempted_at, (n - 1)::INT AS pos,
    field.question AS question, field.answer AS answer
FROM apply_attempts, unnest(answers) WITH ORDINALITY f(field, n)
WHERE field.question IS NOT NULL
