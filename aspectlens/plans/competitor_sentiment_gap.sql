-- Own compound score and positive shares against the competitors' in the box.
WITH pairs AS (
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
)
, spec AS (
  SELECT business_id, unnest(list_filter(string_split(categories, ', '),
                             lambda x: x <> '' AND x NOT IN ('Food', 'Restaurants'))) AS cat
  FROM card WHERE categories IS NOT NULL
)
SELECT DISTINCT s.business_id AS target_id, b.business_id AS competitor_id, b.name AS competitor_name,
       b.latitude, b.longitude
FROM spec s JOIN card a ON a.business_id = s.business_id
JOIN card b ON b.business_id <> a.business_id AND b.name <> a.name AND starts_with(b.categories, s.cat)
 AND abs(b.latitude - a.latitude) <= 0.05 AND abs(b.longitude - a.longitude) <= 0.05
),
card AS (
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
pooled AS (
  SELECT p.target_id, count(*) AS n_competitors, avg(c.v_composite) AS competitor_composite,
         sum(c.f_positive) AS fp, sum(c.f_positive + c.f_neutral + c.f_negative) AS ft,
         sum(c.p_positive) AS pp, sum(c.p_positive + c.p_neutral + c.p_negative) AS pt,
         sum(c.s_positive) AS sp, sum(c.s_positive + c.s_neutral + c.s_negative) AS st
  FROM pairs p JOIN card c ON c.business_id = p.competitor_id
  GROUP BY p.target_id
),
own AS (
  SELECT business_id AS target_id, v_composite,
         f_positive / (f_positive + f_neutral + f_negative) AS food_share,
         p_positive / (p_positive + p_neutral + p_negative) AS price_share,
         s_positive / (s_positive + s_neutral + s_negative) AS service_share
  FROM card
)
SELECT o.target_id, n_competitors, v_composite, competitor_composite,
       v_composite - competitor_composite AS composite_gap,
       food_share, fp / ft AS competitor_food_share, food_share - fp / ft AS food_gap,
       price_share, pp / pt AS competitor_price_share, price_share - pp / pt AS price_gap,
       service_share, sp / st AS competitor_service_share, service_share - sp / st AS service_gap
FROM own o JOIN pooled q ON q.target_id = o.target_id
