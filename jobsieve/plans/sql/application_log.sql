SELECT DISTINCT attempt_id, attempted_at, job_id,
    nullif(regexp_extract(
        split_part(page_title, ' | ', 1), '\(?\p{Nd}?\)?[' || :white_space || ']?([\pL\pN_].*)', 1
    ), '') AS job,
    nullif(regexp_extract(split_part(page_title, ' | ', 2), '[\pL\pN_].*'), '') AS company,
    coalesce(button_text <> '', false) AS attempted, succeeded,
    coalesce(candidate_id, 'default') AS candidate_id, proxy_used
FROM apply_attempts
WHERE contains(page_title, ' | ')
