-- Aspect files paired by (shard, row_index).
WITH s AS (SELECT DISTINCT * FROM aspect_score WHERE aspect IN ('food', 'price', 'service')),
k AS (SELECT DISTINCT shard, row_index FROM s)
SELECT k.shard, k.row_index,
       coalesce(fo.review_id, pr.review_id, se.review_id) AS review_id,
       coalesce(fo.business_id, pr.business_id, se.business_id) AS business_id,
       fo.rating AS food_rating, pr.rating AS price_rating, se.rating AS service_rating
FROM k
LEFT JOIN s fo ON fo.shard = k.shard AND fo.row_index = k.row_index AND fo.aspect = 'food'
LEFT JOIN s pr ON pr.shard = k.shard AND pr.row_index = k.row_index AND pr.aspect = 'price'
LEFT JOIN s se ON se.shard = k.shard AND se.row_index = k.row_index AND se.aspect = 'service'
