-- Rating counts per business and aspect.
SELECT business_id, aspect,
       count(*) FILTER (WHERE rating = 1) AS n_positive,
       count(*) FILTER (WHERE rating = 2) AS n_neutral,
       count(*) FILTER (WHERE rating = 3) AS n_negative
FROM (SELECT DISTINCT * FROM aspect_score) WHERE rating IN (1, 2, 3)
GROUP BY business_id, aspect
