-- Cleaned labels per aspect and class, with share and majority flag.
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
)
, cells AS (
  SELECT a.aspect, CAST(l.x AS INTEGER) AS label
  FROM (VALUES ('food'), ('price'), ('service')) a(aspect), (VALUES (1), (2), (3)) l(x)
),
n AS (
  SELECT cells.aspect, cells.label, count(clean.label_id) AS n_labels
  FROM cells LEFT JOIN clean ON clean.aspect = cells.aspect AND clean.label = cells.label GROUP BY ALL
)
SELECT aspect, label, n_labels,
       CASE WHEN sum(n_labels) OVER (PARTITION BY aspect) > 0
            THEN n_labels / sum(n_labels) OVER (PARTITION BY aspect) END AS share,
       row_number() OVER (PARTITION BY aspect ORDER BY n_labels DESC, label) = 1 AS is_majority
FROM n
