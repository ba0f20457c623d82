-- Cleaned reviews of Toronto restaurants, one row per review_id.
SELECT business_id, review_id,
       lower(regexp_replace(text, '[-()"#/@;:<>{}`+=~|.!?,]' || chr(10) || '''[^A-Z0-9-]', '', 'g')) AS text
FROM (SELECT DISTINCT * FROM review) r
WHERE business_id IN (SELECT business_id FROM business
                      WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
