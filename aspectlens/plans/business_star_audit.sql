-- Listed stars against mean review stars rounded to the nearest half star.
WITH m AS (
  SELECT business_id, avg(stars) AS mean_stars
  FROM (SELECT DISTINCT * FROM review) WHERE stars IS NOT NULL GROUP BY business_id
)
SELECT b.business_id, b.stars AS listed_stars, m.mean_stars,
       round(m.mean_stars * 2) / 2 AS computed_stars,
       b.stars = round(m.mean_stars * 2) / 2 AS matches
FROM business b JOIN m ON m.business_id = b.business_id
