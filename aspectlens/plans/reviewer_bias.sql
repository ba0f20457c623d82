-- Per reviewer: mean stars given and mean gap to the reviewed business's mean review stars.
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM review WHERE stars IS NOT NULL),
m AS (SELECT business_id, avg(stars) AS business_mean FROM r GROUP BY business_id)
SELECT user_id, count(*) AS n_reviews, avg(stars) AS mean_stars, avg(stars - business_mean) AS mean_gap
FROM r JOIN m USING (business_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
