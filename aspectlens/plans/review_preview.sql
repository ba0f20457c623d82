-- The first twenty corpus reviews by review_id (byte order).
WITH corpus AS (
  SELECT business_id, review_id,
         lower(regexp_replace(text, '[-()"#/@;:<>{}`+=~|.!?,]' || chr(10) || '''[^A-Z0-9-]', '', 'g')) AS text
  FROM (SELECT DISTINCT * FROM review) r
  WHERE business_id IN (SELECT business_id FROM business
                        WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
)
SELECT review_id, business_id, text FROM corpus ORDER BY review_id COLLATE "binary" LIMIT 20
