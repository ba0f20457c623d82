-- Scorecard counts summed per aspect.
WITH cohort AS (
  SELECT business_id FROM business
  WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
),
counts AS (
  SELECT business_id,
    count(*) FILTER (WHERE aspect = 'food' AND rating = 1) AS f1,
    count(*) FILTER (WHERE aspect = 'food' AND rating = 2) AS f2,
    count(*) FILTER (WHERE aspect = 'food' AND rating = 3) AS f3,
    count(*) FILTER (WHERE aspect = 'price' AND rating = 1) AS p1,
    count(*) FILTER (WHERE aspect = 'price' AND rating = 2) AS p2,
    count(*) FILTER (WHERE aspect = 'price' AND rating = 3) AS p3,
    count(*) FILTER (WHERE aspect = 'service' AND rating = 1) AS s1,
    count(*) FILTER (WHERE aspect = 'service' AND rating = 2) AS s2,
    count(*) FILTER (WHERE aspect = 'service' AND rating = 3) AS s3
  FROM (SELECT DISTINCT * FROM aspect_score) WHERE rating IN (1, 2, 3)
  GROUP BY business_id
),
card AS (
  SELECT k.* FROM counts k
  JOIN cohort c ON c.business_id = k.business_id
  WHERE f1 + f2 + f3 > 0 AND p1 + p2 + p3 > 0 AND s1 + s2 + s3 > 0
    AND k.business_id IN (SELECT id FROM polarity_score)
)
SELECT 'food' AS aspect, CAST(coalesce(sum(f1), 0) AS BIGINT) AS positive,
       CAST(coalesce(sum(f2), 0) AS BIGINT) AS neutral, CAST(coalesce(sum(f3), 0) AS BIGINT) AS negative FROM card
UNION ALL
SELECT 'price', CAST(coalesce(sum(p1), 0) AS BIGINT), CAST(coalesce(sum(p2), 0) AS BIGINT),
       CAST(coalesce(sum(p3), 0) AS BIGINT) FROM card
UNION ALL
SELECT 'service', CAST(coalesce(sum(s1), 0) AS BIGINT), CAST(coalesce(sum(s2), 0) AS BIGINT),
       CAST(coalesce(sum(s3), 0) AS BIGINT) FROM card
