-- Audit counts: cohort, corpus reviews, reviewed businesses, scorecard rows.
WITH cohort AS (
  SELECT business_id FROM business
  WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
),
counts AS (
  SELECT business_id,
    count(*) FILTER (WHERE aspect = 'food') AS nf,
    count(*) FILTER (WHERE aspect = 'price') AS np,
    count(*) FILTER (WHERE aspect = 'service') AS ns
  FROM (SELECT DISTINCT * FROM aspect_score) WHERE rating IN (1, 2, 3)
  GROUP BY business_id
)
SELECT
  (SELECT count(*) FROM cohort) AS cohort_businesses,
  (SELECT count(DISTINCT review_id) FROM review WHERE business_id IN (SELECT business_id FROM cohort)) AS corpus_reviews,
  (SELECT count(*) FROM cohort WHERE business_id IN (SELECT business_id FROM review)) AS reviewed_businesses,
  (SELECT count(*) FROM counts k WHERE k.business_id IN (SELECT business_id FROM cohort)
     AND nf > 0 AND np > 0 AND ns > 0 AND k.business_id IN (SELECT id FROM polarity_score)) AS scorecard_businesses
