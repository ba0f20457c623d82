-- Reviews naming an unknown business.
SELECT DISTINCT review_id, business_id, date FROM review
WHERE business_id NOT IN (SELECT business_id FROM business)
