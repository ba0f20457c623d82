-- Reviews labelled twice or more per aspect.
SELECT review_id, lower(trim(aspect, ' ')) AS aspect, count(*) AS n_rows,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels,
       len(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) = 1 AND count(label) = count(*) AS agree
FROM aspect_label WHERE review_id IS NOT NULL
GROUP BY review_id, lower(trim(aspect, ' ')) HAVING count(*) >= 2
