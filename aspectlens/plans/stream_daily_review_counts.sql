-- Distinct reviews per business and calendar day of the review date.
SELECT business_id, CAST(date AS DATE) AS day, count(DISTINCT review_id) AS n_reviews
FROM review GROUP BY 1, 2
