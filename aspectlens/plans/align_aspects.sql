-- Per review_id: each aspect's rating from its smallest (shard, row_index) row.
WITH s AS (SELECT DISTINCT * FROM aspect_score WHERE review_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id, aspect ORDER BY shard, row_index) AS rn FROM s
),
f AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.review_id,
       coalesce(fo.business_id, pr.business_id, se.business_id) AS business_id,
       fo.rating AS food_rating, pr.rating AS price_rating, se.rating AS service_rating
FROM (SELECT DISTINCT review_id FROM f WHERE aspect IN ('food', 'price', 'service')) r
LEFT JOIN f fo ON fo.review_id = r.review_id AND fo.aspect = 'food'
LEFT JOIN f pr ON pr.review_id = r.review_id AND pr.aspect = 'price'
LEFT JOIN f se ON se.review_id = r.review_id AND se.aspect = 'service'
