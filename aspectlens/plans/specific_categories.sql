-- Category lists without the generic Food and Restaurants entries.
SELECT business_id, cats AS categories, CAST(len(cats) AS INTEGER) AS n_specific
FROM (SELECT business_id, list_filter(string_split(categories, ', '),
                                      lambda x: x <> '' AND x NOT IN ('Food', 'Restaurants')) AS cats
      FROM business WHERE categories IS NOT NULL)
