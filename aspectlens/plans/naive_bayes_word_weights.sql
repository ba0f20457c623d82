-- Multinomial naive Bayes with add-one smoothing per aspect.
WITH v AS (
  SELECT label_id, review_id, lower(trim(aspect, ' ')) AS aspect, label, text FROM aspect_label
  WHERE lower(trim(aspect, ' ')) IN ('food', 'price', 'service') AND label IN (1, 2, 3) AND text IS NOT NULL
),
g AS (
  SELECT review_id, aspect, min(label) AS lo, max(label) AS hi, min(label_id) AS first_id
  FROM v WHERE review_id IS NOT NULL GROUP BY review_id, aspect
),
clean AS (
  SELECT v.label_id, v.review_id, v.aspect, v.label, v.text FROM v
LEFT JOIN g ON g.review_id = v.review_id AND g.aspect = v.aspect
WHERE v.review_id IS NULL OR (g.lo = g.hi AND v.label_id = g.first_id)
),
lt AS (SELECT aspect, label, list_filter(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)), lambda x: NOT list_contains(sw.w, x)) AS tokens FROM clean, (SELECT list(word) AS w FROM word_list WHERE kind = 'stop' AND lang = 'en') sw),
per_label AS (SELECT aspect, label, count(*) AS n_rows, sum(len(tokens)) AS t FROM lt GROUP BY ALL),
per_aspect AS (SELECT aspect, count(*) AS n_aspect FROM lt GROUP BY ALL),
tc AS (SELECT aspect, label, token, count(*) AS c FROM (SELECT aspect, label, unnest(tokens) AS token FROM lt) GROUP BY ALL),
voc AS (SELECT DISTINCT aspect, token FROM tc),
vs AS (SELECT aspect, count(*) AS v FROM voc GROUP BY ALL)
SELECT voc.aspect, pl.label, voc.token, ln(pl.n_rows / pa.n_aspect) AS log_prior,
       ln((coalesce(tc.c, 0) + 1) / (pl.t + vs.v)) AS log_prob
FROM voc JOIN per_label pl ON pl.aspect = voc.aspect
JOIN per_aspect pa ON pa.aspect = voc.aspect JOIN vs ON vs.aspect = voc.aspect
LEFT JOIN tc ON tc.aspect = voc.aspect AND tc.label = pl.label AND tc.token = voc.token
