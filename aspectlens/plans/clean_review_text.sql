-- The corpus cleaning rule applied to every distinct review.
SELECT DISTINCT review_id,
       lower(regexp_replace(text, '[-()"#/@;:<>{}`+=~|.!?,]' || chr(10) || '''[^A-Z0-9-]', '', 'g')) AS clean_text
FROM review
