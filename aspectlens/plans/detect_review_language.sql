-- Language with the most distinct stop words (ties en, fr, es, de).
WITH lang AS (
  SELECT review_id, business_id, text,
    CAST(len(list_intersect(toks, (SELECT list(word) FROM word_list WHERE kind = 'stop' AND lang = 'en'))) AS INTEGER) AS n_en,
    CAST(len(list_intersect(toks, (SELECT list(word) FROM word_list WHERE kind = 'stop' AND lang = 'fr'))) AS INTEGER) AS n_fr,
    CAST(len(list_intersect(toks, (SELECT list(word) FROM word_list WHERE kind = 'stop' AND lang = 'es'))) AS INTEGER) AS n_es,
    CAST(len(list_intersect(toks, (SELECT list(word) FROM word_list WHERE kind = 'stop' AND lang = 'de'))) AS INTEGER) AS n_de
  FROM (SELECT review_id, business_id, text, coalesce(list_distinct(regexp_extract_all(lower(text), '\pL+')), []) AS toks
        FROM (SELECT DISTINCT * FROM review))
),
detected AS (
  SELECT *, CASE WHEN greatest(n_en, n_fr, n_es, n_de) = 0 THEN 'und'
                 WHEN n_en = greatest(n_en, n_fr, n_es, n_de) THEN 'en'
                 WHEN n_fr = greatest(n_en, n_fr, n_es, n_de) THEN 'fr'
                 WHEN n_es = greatest(n_en, n_fr, n_es, n_de) THEN 'es' ELSE 'de' END AS language
  FROM lang
)
SELECT review_id, language, n_en, n_fr, n_es, n_de FROM detected
