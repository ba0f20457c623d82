-- Valid ratings as three 0/1 indicators.
SELECT shard, aspect, row_index, business_id,
       CAST(rating = 1 AS INTEGER) AS is_positive,
       CAST(rating = 2 AS INTEGER) AS is_neutral,
       CAST(rating = 3 AS INTEGER) AS is_negative
FROM (SELECT DISTINCT * FROM aspect_score) WHERE rating IN (1, 2, 3)
