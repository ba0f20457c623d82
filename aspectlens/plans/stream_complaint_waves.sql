WITH low AS (
  SELECT DISTINCT review_id, business_id, user_id, date FROM review WHERE stars <= 2),
marked AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY business_id ORDER BY date) >= INTERVAL 720 HOUR, false) AS apart
  FROM low),
placed AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY business_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS wave FROM marked)
SELECT business_id, min(date) AS wave_start, max(date) AS wave_end, count(*) AS n_reviews,
       count(DISTINCT user_id) AS n_reviewers
FROM placed GROUP BY business_id, wave HAVING count(*) >= 3
