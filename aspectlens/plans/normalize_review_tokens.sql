-- ASCII letter runs, lower-cased, English stop words removed.
SELECT review_id, array_to_string(t, ' ') AS tokens_text, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT DISTINCT review_id, coalesce(list_filter(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)), lambda x: NOT list_contains(sw.w, x)), []) AS t FROM review, (SELECT list(word) AS w FROM word_list WHERE kind = 'stop' AND lang = 'en') sw)
