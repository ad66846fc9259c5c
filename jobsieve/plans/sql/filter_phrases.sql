-- uses: active_entries
-- A candidate without title filters has one row with a null phrase.
SELECT candidate_id, filter_no, phrase
FROM active_entries, unnest(title_filters) WITH ORDINALITY f(phrase, filter_no)
UNION ALL
SELECT candidate_id, 0, NULL FROM active_entries WHERE len(title_filters) = 0
