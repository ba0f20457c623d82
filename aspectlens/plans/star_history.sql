-- Reviews standing at the end of each month in which one of a business's versions starts or ends.
WITH r AS (SELECT DISTINCT review_id, business_id, date, stars FROM review),
e AS (
  SELECT review_id, business_id, date AS since, 0 AS step, NULL::TIMESTAMP AS edited_at, NULL::BIGINT AS edit_id, stars, false AS gone
  FROM r
  UNION ALL
  SELECT r.review_id, r.business_id, greatest(x.edited_at, r.date), 1, x.edited_at, x.edit_id, x.stars,
         coalesce(lower(trim(x.action)) = 'delete', false)
  FROM review_edit x JOIN r ON r.review_id = x.review_id
),
v AS (
  SELECT business_id, since, gone, lead(since) OVER w AS ends,
         last_value(stars IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stars,
         coalesce(bool_or(gone) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS too_late
  FROM e WINDOW w AS (PARTITION BY review_id ORDER BY step, edited_at, edit_id)
),
k AS (SELECT * FROM v WHERE NOT gone AND NOT too_late),
m AS (
  SELECT business_id, CAST(date_trunc('month', since) AS DATE) AS month FROM k
  UNION
  SELECT business_id, CAST(date_trunc('month', ends) AS DATE) FROM k WHERE ends IS NOT NULL
)
SELECT m.business_id, m.month, count(k.business_id) AS n_reviews, avg(k.stars) AS mean_stars
FROM m LEFT JOIN k ON k.business_id = m.business_id AND k.since < m.month + INTERVAL 1 MONTH
  AND (k.ends IS NULL OR k.ends >= m.month + INTERVAL 1 MONTH)
GROUP BY m.business_id, m.month
