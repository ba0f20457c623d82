-- Business pairs with at least three distinct reviewers in common.
WITH links AS (
  SELECT DISTINCT user_id, business_id FROM review
  WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM business)
)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_shared
FROM links a JOIN links b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2
HAVING count(*) >= 3
