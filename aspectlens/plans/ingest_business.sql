-- Business rows with validity and the first failing reason.
SELECT business_id, reason IS NULL AS valid, reason FROM (
  SELECT business_id,
         CASE WHEN latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
                   OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'bad_coordinates'
              WHEN stars IS NOT NULL AND (stars < 1 OR stars > 5) THEN 'bad_stars'
              WHEN categories IS NULL OR trim(categories, ' ') = '' THEN 'no_categories' END AS reason
  FROM business)
