-- Distinct reviews of the business with the most review rows (ties: lowest id).
WITH top AS (
  SELECT business_id FROM review GROUP BY business_id
  ORDER BY count(*) DESC, business_id ASC LIMIT 1
)
SELECT DISTINCT review_id, user_id, stars, text, date
FROM review WHERE business_id = (SELECT business_id FROM top)
