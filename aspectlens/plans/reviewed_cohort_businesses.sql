-- Cohort businesses named by at least one review row.
SELECT business_id, name, latitude, longitude
FROM business b
WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
  AND EXISTS (SELECT 1 FROM review r WHERE r.business_id = b.business_id)
