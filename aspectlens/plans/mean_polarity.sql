-- Mean lexicon scores per business: exact sums of 1e-4 units, half-away rounding.
WITH u AS (
  SELECT id AS business_id, count(*) AS n,
         sum(CAST(round(composite * 10000) AS BIGINT)) AS uc,
         sum(CAST(round(positive * 10000) AS BIGINT)) AS up,
         sum(CAST(round(neutral * 10000) AS BIGINT)) AS uu,
         sum(CAST(round(negative * 10000) AS BIGINT)) AS un
  FROM (SELECT DISTINCT * FROM polarity_score) GROUP BY id
)
SELECT business_id, n AS n_rows,
       CAST(sign(uc) * ((2 * abs(uc) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_composite,
       CAST(sign(up) * ((2 * abs(up) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_positive,
       CAST(sign(uu) * ((2 * abs(uu) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_neutral,
       CAST(sign(un) * ((2 * abs(un) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_negative
FROM u
