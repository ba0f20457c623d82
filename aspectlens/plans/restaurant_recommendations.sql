WITH cohort AS (
  SELECT business_id FROM business WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')),
reviews AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM review
  WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM cohort)),
tastes AS (
  SELECT user_id, business_id, coalesce(avg(stars) >= 4, false) AS likes FROM reviews GROUP BY ALL),
likes AS (SELECT user_id, business_id FROM tastes WHERE likes),
totals AS (SELECT business_id, count(*) AS n FROM likes GROUP BY ALL),
pairs AS (
  SELECT a.business_id AS a, b.business_id AS b, count(*) AS n
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
similar_to AS (
  SELECT a, b, pairs.n / sqrt(x.n * y.n) AS similarity
  FROM pairs JOIN totals x ON x.business_id = a JOIN totals y ON y.business_id = b),
scored AS (
  SELECT user_id, b AS business_id, sum(similarity) AS score
  FROM likes JOIN similar_to ON a = business_id GROUP BY user_id, b),
fresh AS (SELECT scored.* FROM scored ANTI JOIN tastes USING (user_id, business_id)),
ranked AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id) AS rank,
         business_id, score FROM fresh)
SELECT * FROM ranked WHERE rank <= 10
