-- Review ids with several raw rows, and whether all rows are identical.
SELECT review_id, count(*) AS n_copies,
       count(DISTINCT (user_id, business_id, stars, useful, funny, cool, text, date)) = 1 AS identical
FROM review GROUP BY review_id HAVING count(*) >= 2
