-- Cleaned hand labels.
WITH v AS (
  SELECT label_id, review_id, lower(trim(aspect, ' ')) AS aspect, label, text FROM aspect_label
  WHERE lower(trim(aspect, ' ')) IN ('food', 'price', 'service') AND label IN (1, 2, 3) AND text IS NOT NULL
),
g AS (
  SELECT review_id, aspect, min(label) AS lo, max(label) AS hi, min(label_id) AS first_id
  FROM v WHERE review_id IS NOT NULL GROUP BY review_id, aspect
)
SELECT v.label_id, v.review_id, v.aspect, v.label, v.text FROM v
LEFT JOIN g ON g.review_id = v.review_id AND g.aspect = v.aspect
WHERE v.review_id IS NULL OR (g.lo = g.hi AND v.label_id = g.first_id)
