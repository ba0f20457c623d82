-- Monthly positive share of predictions beside the labels positive share.
WITH clean AS (
  SELECT v.label_id, v.review_id, v.aspect, v.label, v.text FROM (
    SELECT label_id, review_id, lower(trim(aspect, ' ')) AS aspect, label, text FROM aspect_label
    WHERE lower(trim(aspect, ' ')) IN ('food', 'price', 'service') AND label IN (1, 2, 3) AND text IS NOT NULL) v
  LEFT JOIN (
    SELECT review_id, lower(trim(aspect, ' ')) AS aspect, min(label) AS lo, max(label) AS hi, min(label_id) AS first_id
    FROM aspect_label
    WHERE lower(trim(aspect, ' ')) IN ('food', 'price', 'service') AND label IN (1, 2, 3) AND text IS NOT NULL
      AND review_id IS NOT NULL
    GROUP BY 1, 2) g ON g.review_id = v.review_id AND g.aspect = v.aspect
  WHERE v.review_id IS NULL OR (g.lo = g.hi AND v.label_id = g.first_id)
),
preds AS (
  SELECT review_id, aspect, rating AS predicted, pp, pu, pn FROM (
    SELECT review_id, aspect, rating,
      TRY_CAST(nullif(regexp_extract(prob_pos, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS pp,
      TRY_CAST(nullif(regexp_extract(prob_neu, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS pu,
      TRY_CAST(nullif(regexp_extract(prob_neg, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS pn
    FROM (SELECT DISTINCT * FROM aspect_score))
  WHERE coalesce(pp, 0) + coalesce(pu, 0) + coalesce(pn, 0) > 0 AND rating IN (1, 2, 3) AND review_id IS NOT NULL
),
pairs AS (
  SELECT c.aspect, p.predicted, c.label AS actual,
         CASE c.label WHEN 1 THEN pp WHEN 2 THEN pu ELSE pn END AS p_actual
  FROM clean c JOIN preds p ON p.review_id = c.review_id AND p.aspect = c.aspect
  WHERE c.review_id IS NOT NULL
),
cells AS (
  SELECT a.aspect, CAST(p.x AS INTEGER) AS predicted, CAST(q.x AS INTEGER) AS actual
  FROM (VALUES ('food'), ('price'), ('service')) a(aspect), (VALUES (1), (2), (3)) p(x), (VALUES (1), (2), (3)) q(x)
),
matrix AS (
  SELECT cells.aspect, cells.predicted, cells.actual, count(pairs.actual) AS n
  FROM cells LEFT JOIN pairs ON pairs.aspect = cells.aspect AND pairs.predicted = cells.predicted
   AND pairs.actual = cells.actual
  GROUP BY ALL
)
, dated AS (
  SELECT p.aspect, p.predicted, CAST(date_trunc('month', r.date) AS DATE) AS month
  FROM preds p JOIN (SELECT DISTINCT review_id, date FROM review) r ON r.review_id = p.review_id
),
ls AS (SELECT aspect, avg(CAST(label = 1 AS DOUBLE)) AS label_positive_share FROM clean GROUP BY aspect)
SELECT d.aspect, d.month, count(*) AS n_predicted, avg(CAST(predicted = 1 AS DOUBLE)) AS predicted_positive_share,
       any_value(ls.label_positive_share) AS label_positive_share
FROM dated d LEFT JOIN ls ON ls.aspect = d.aspect GROUP BY d.aspect, d.month
