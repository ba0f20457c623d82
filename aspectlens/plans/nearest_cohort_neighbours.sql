-- Brute force: five nearest other cohort businesses by Euclidean degrees.
WITH c AS (
  SELECT business_id, latitude, longitude FROM business
  WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT (latitude = 0 AND longitude = 0)
),
d AS (
  SELECT a.business_id, b.business_id AS neighbour_id,
         sqrt((b.latitude - a.latitude) ** 2 + (b.longitude - a.longitude) ** 2) AS distance
  FROM c a JOIN c b ON a.business_id <> b.business_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance, neighbour_id) AS rank FROM d
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM r WHERE rank <= 5
