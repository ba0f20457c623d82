-- Businesses and distinct reviews per category piece.
WITH bc AS (
  SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category
  FROM business WHERE categories IS NOT NULL
)
SELECT category, count(DISTINCT bc.business_id) AS n_businesses, count(DISTINCT r.review_id) AS n_reviews
FROM bc LEFT JOIN review r ON r.business_id = bc.business_id
WHERE category <> ''
GROUP BY category
