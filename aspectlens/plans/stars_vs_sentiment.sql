-- Mean imported composite per review star rating.
SELECT r.stars, count(*) AS n_reviews, avg(p.composite) AS mean_composite
FROM (SELECT DISTINCT * FROM polarity_score) p
JOIN (SELECT DISTINCT review_id, stars FROM review) r ON r.review_id = p.review_id
WHERE p.review_id IS NOT NULL AND p.composite IS NOT NULL AND r.stars IS NOT NULL
GROUP BY r.stars
