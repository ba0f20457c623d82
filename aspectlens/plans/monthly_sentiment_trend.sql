-- Mean composite per cohort business and month, with a three-calendar-month rolling mean.
WITH p AS (
  SELECT p.id AS business_id, CAST(date_trunc('month', r.date) AS DATE) AS month, p.composite
  FROM (SELECT DISTINCT * FROM polarity_score) p
  JOIN (SELECT DISTINCT review_id, date FROM review) r ON r.review_id = p.review_id
  WHERE p.review_id IS NOT NULL AND p.composite IS NOT NULL
    AND p.id IN (SELECT business_id FROM business
                 WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
),
m AS (SELECT business_id, month, count(*) AS n, sum(composite) AS total FROM p GROUP BY 1, 2)
SELECT a.business_id, a.month, a.n AS n_reviews, a.total / a.n AS mean_composite,
       (SELECT sum(b.total) / sum(b.n) FROM m b
        WHERE b.business_id = a.business_id AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS rolling_mean_3m
FROM m a
