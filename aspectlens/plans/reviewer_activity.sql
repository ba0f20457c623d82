-- Per reviewer activity over distinct reviews.
SELECT user_id, count(DISTINCT review_id) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM review) WHERE user_id IS NOT NULL GROUP BY user_id
