-- Distinct reviews with validity and the first failing reason.
SELECT review_id, reason IS NULL AS valid, reason FROM (
  SELECT review_id,
         CASE WHEN business_id NOT IN (SELECT business_id FROM business) THEN 'unknown_business'
              WHEN stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars'
              WHEN text IS NULL OR regexp_replace(text, '[\s\x0b\x{00A0}]', '', 'g') = '' THEN 'empty_text'
              WHEN useful < 0 OR funny < 0 OR cool < 0 THEN 'bad_votes' END AS reason
  FROM (SELECT DISTINCT * FROM review))
