-- Share of guests who came back to a restaurant after each food, price and service rating.
WITH detail AS (
  WITH s AS (SELECT DISTINCT * FROM aspect_score WHERE review_id IS NOT NULL),
  p AS (
    SELECT shard, aspect, row_index, review_id, business_id, rating,
           TRY_CAST(nullif(regexp_extract(prob_pos, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS pp,
           TRY_CAST(nullif(regexp_extract(prob_neu, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS pu,
           TRY_CAST(nullif(regexp_extract(prob_neg, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS pn,
           row_number() OVER (PARTITION BY review_id, aspect ORDER BY shard, row_index) AS rn
    FROM s
  ),
  f AS (SELECT * FROM p WHERE rn = 1),
  w AS (
    SELECT fo.review_id, fo.business_id,
           fo.rating AS fr, fo.pp AS fpp, fo.pu AS fpu, fo.pn AS fpn,
           pr.rating AS pr_, pr.pp AS ppp, pr.pu AS ppu, pr.pn AS ppn,
           se.rating AS sr, se.pp AS spp, se.pu AS spu, se.pn AS spn
    FROM f fo
    JOIN f pr ON pr.review_id = fo.review_id AND pr.aspect = 'price'
    JOIN f se ON se.review_id = fo.review_id AND se.aspect = 'service'
    WHERE fo.aspect = 'food' AND coalesce(se.pp, 0) + coalesce(se.pu, 0) + coalesce(se.pn, 0) > 0
  )
  SELECT w.review_id, b.longitude, b.latitude, w.business_id, b.name, r.text,
         fr AS food_rating, fpp AS f_prob_pos, fpu AS f_prob_neu, fpn AS f_prob_neg,
         pr_ AS price_rating, ppp AS p_prob_pos, ppu AS p_prob_neu, ppn AS p_prob_neg,
         sr AS service_rating, spp AS s_prob_pos, spu AS s_prob_neu, spn AS s_prob_neg
  FROM w
  JOIN business b ON b.business_id = w.business_id
    AND contains(b.categories, 'Restaurants,') AND contains(b.city, 'Toronto')
  LEFT JOIN (SELECT DISTINCT review_id, text FROM review) r ON r.review_id = w.review_id
),
rated AS (
  SELECT review_id, 'food' AS aspect, food_rating AS rating FROM detail
  UNION ALL SELECT review_id, 'price', price_rating FROM detail
  UNION ALL SELECT review_id, 'service', service_rating FROM detail
),
visits AS (SELECT DISTINCT review_id, user_id, business_id, date FROM review WHERE user_id IS NOT NULL),
told AS (
  SELECT aspect, rating, EXISTS (SELECT 1 FROM visits l WHERE l.user_id = v.user_id AND l.business_id = v.business_id
                                 AND l.date > v.date) AS back
  FROM rated JOIN visits v ON v.review_id = rated.review_id WHERE rating IN (1, 2, 3)
)
SELECT aspect, rating, count(*) AS n_reviews, count(*) FILTER (back) AS n_returned, avg(CAST(back AS INT)) AS return_share
FROM told GROUP BY aspect, rating
