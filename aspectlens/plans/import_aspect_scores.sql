-- Typed long classifier output with parsed probabilities and a scored flag.
WITH s AS (SELECT DISTINCT * FROM aspect_score),
p AS (
  SELECT shard, aspect, row_index, review_id, business_id, rating,
         TRY_CAST(nullif(regexp_extract(prob_pos, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS prob_pos,
         TRY_CAST(nullif(regexp_extract(prob_neu, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS prob_neu,
         TRY_CAST(nullif(regexp_extract(prob_neg, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?', 0), '') AS DOUBLE) AS prob_neg
  FROM s
)
SELECT *, coalesce(prob_pos, 0) + coalesce(prob_neu, 0) + coalesce(prob_neg, 0) > 0 AS scored FROM p
