-- Claimed review count against distinct reviews present.
SELECT b.business_id, b.review_count AS claimed, coalesce(p.n, 0) AS present,
       b.review_count - coalesce(p.n, 0) AS difference
FROM business b
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n FROM review GROUP BY business_id) p
  ON p.business_id = b.business_id
