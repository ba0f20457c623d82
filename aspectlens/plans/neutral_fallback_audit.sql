-- Imported predictions breaking the fallback rule.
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
),
p AS (
  SELECT shard, aspect, row_index, review_id, rating,
    TRY_CAST(nullif(regexp_extract(prob_pos, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS a,
    TRY_CAST(nullif(regexp_extract(prob_neu, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS b,
    TRY_CAST(nullif(regexp_extract(prob_neg, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS c
  FROM (SELECT DISTINCT * FROM aspect_score) WHERE review_id IS NOT NULL
),
q AS (
  SELECT p.*, coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0) > 0 AS scored,
         coalesce(d.language = 'en' AND regexp_replace(d.text, '[\s\x0b\x{00A0}]', '', 'g') <> '', false) AS expected
  FROM p LEFT JOIN detected d ON d.review_id = p.review_id
)
SELECT shard, aspect, row_index, review_id,
       CASE WHEN scored AND NOT expected THEN 'scored_not_english'
            WHEN NOT scored AND expected THEN 'unscored_english'
            ELSE 'bad_fallback' END AS problem
FROM q
WHERE (scored AND NOT expected) OR (NOT scored AND expected)
   OR (NOT scored AND NOT coalesce(rating = 2 AND a = 0 AND b = 0 AND c = 0, false))
