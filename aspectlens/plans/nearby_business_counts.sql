-- Brute force: other located cohort businesses inside the 0.05-degree box.
WITH c AS (
  SELECT business_id, latitude, longitude FROM business
  WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
    AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT a.business_id, count(b.business_id) AS n_nearby
FROM c a LEFT JOIN c b
  ON a.business_id <> b.business_id
 AND abs(b.latitude - a.latitude) <= 0.05 AND abs(b.longitude - a.longitude) <= 0.05
GROUP BY a.business_id
