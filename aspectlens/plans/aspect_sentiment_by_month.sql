-- Monthly rating counts per aspect over cohort businesses.
WITH s AS (
  SELECT * FROM (SELECT DISTINCT * FROM aspect_score)
  WHERE review_id IS NOT NULL AND rating IN (1, 2, 3)
    AND business_id IN (SELECT business_id FROM business
                        WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
)
SELECT CAST(date_trunc('month', r.date) AS DATE) AS month, s.aspect,
       count(*) FILTER (WHERE rating = 1) AS n_positive,
       count(*) FILTER (WHERE rating = 2) AS n_neutral,
       count(*) FILTER (WHERE rating = 3) AS n_negative
FROM s JOIN (SELECT DISTINCT review_id, date FROM review) r ON r.review_id = s.review_id
GROUP BY 1, 2
