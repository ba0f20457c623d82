-- Scored predictions whose rating is not the position of the largest probability.
WITH p AS (
  SELECT shard, aspect, row_index, rating,
    TRY_CAST(nullif(regexp_extract(prob_pos, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS a,
    TRY_CAST(nullif(regexp_extract(prob_neu, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS b,
    TRY_CAST(nullif(regexp_extract(prob_neg, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS c
  FROM (SELECT DISTINCT * FROM aspect_score)
),
m AS (
  SELECT *, CAST(CASE WHEN a >= b AND a >= c THEN 1 WHEN b >= c THEN 2 ELSE 3 END AS INTEGER) AS argmax_rating
  FROM p WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND a + b + c > 0
)
SELECT shard, aspect, row_index, rating, argmax_rating FROM m
WHERE rating IS NULL OR rating <> argmax_rating
