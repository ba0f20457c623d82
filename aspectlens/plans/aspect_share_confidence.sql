-- Positive share per scorecard business and aspect with a Wilson interval (z = 1.96).
WITH card AS (
WITH cohort AS (
  SELECT business_id, name, latitude, longitude, categories, stars, review_count
  FROM business WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
),
counts AS (
  SELECT business_id,
    count(*) FILTER (WHERE aspect = 'food' AND rating = 1) AS f_positive,
    count(*) FILTER (WHERE aspect = 'food' AND rating = 2) AS f_neutral,
    count(*) FILTER (WHERE aspect = 'food' AND rating = 3) AS f_negative,
    count(*) FILTER (WHERE aspect = 'price' AND rating = 1) AS p_positive,
    count(*) FILTER (WHERE aspect = 'price' AND rating = 2) AS p_neutral,
    count(*) FILTER (WHERE aspect = 'price' AND rating = 3) AS p_negative,
    count(*) FILTER (WHERE aspect = 'service' AND rating = 1) AS s_positive,
    count(*) FILTER (WHERE aspect = 'service' AND rating = 2) AS s_neutral,
    count(*) FILTER (WHERE aspect = 'service' AND rating = 3) AS s_negative
  FROM (SELECT DISTINCT * FROM aspect_score) WHERE rating IN (1, 2, 3)
  GROUP BY business_id
),
u AS (
  SELECT id AS business_id, count(*) AS n,
         sum(CAST(round(composite * 10000) AS BIGINT)) AS uc,
         sum(CAST(round(positive * 10000) AS BIGINT)) AS up,
         sum(CAST(round(neutral * 10000) AS BIGINT)) AS uu,
         sum(CAST(round(negative * 10000) AS BIGINT)) AS un
  FROM (SELECT DISTINCT * FROM polarity_score) GROUP BY id
)
SELECT c.business_id, name, latitude, longitude, categories, stars, review_count,
       f_positive, f_neutral, f_negative, p_positive, p_neutral, p_negative,
       s_positive, s_neutral, s_negative,
       CAST(sign(uc) * ((2 * abs(uc) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_composite,
       CAST(sign(up) * ((2 * abs(up) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_positive,
       CAST(sign(uu) * ((2 * abs(uu) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_neutral,
       CAST(sign(un) * ((2 * abs(un) + 100 * n) // (200 * n)) AS DOUBLE) / 100 AS v_negative
FROM cohort c JOIN counts k ON k.business_id = c.business_id
JOIN u ON u.business_id = c.business_id
WHERE f_positive + f_neutral + f_negative > 0
  AND p_positive + p_neutral + p_negative > 0
  AND s_positive + s_neutral + s_negative > 0
),
counts AS (
  SELECT business_id, 'food' AS aspect, f_positive + f_neutral + f_negative AS n_ratings, f_positive AS n_positive FROM card
  UNION ALL
  SELECT business_id, 'price', p_positive + p_neutral + p_negative, p_positive FROM card
  UNION ALL
  SELECT business_id, 'service', s_positive + s_neutral + s_negative, s_positive FROM card
),
shares AS (
  SELECT *, CAST(n_positive AS DOUBLE) / n_ratings AS positive_share FROM counts WHERE n_ratings > 0
)
SELECT business_id, aspect, n_ratings, n_positive, positive_share,
       (positive_share + 1.96 * 1.96 / (2.0 * n_ratings)) / (1 + 1.96 * 1.96 / n_ratings)
         - 1.96 * sqrt(positive_share * (1 - positive_share) / n_ratings + 1.96 * 1.96 / (4.0 * n_ratings * n_ratings))
           / (1 + 1.96 * 1.96 / n_ratings) AS wilson_low,
       (positive_share + 1.96 * 1.96 / (2.0 * n_ratings)) / (1 + 1.96 * 1.96 / n_ratings)
         + 1.96 * sqrt(positive_share * (1 - positive_share) / n_ratings + 1.96 * 1.96 / (4.0 * n_ratings * n_ratings))
           / (1 + 1.96 * 1.96 / n_ratings) AS wilson_high
FROM shares
