-- Text length in code points.
SELECT DISTINCT review_id, CAST(length(text) AS INTEGER) AS n_chars FROM review
