-- Raw city spellings per normalised key.
SELECT lower(regexp_replace(trim(city, ' '), '\s+', ' ', 'g')) AS city_key, count(*) AS n_businesses,
       list_sort(list_distinct(list(city))) AS variants
FROM business WHERE city IS NOT NULL GROUP BY 1
