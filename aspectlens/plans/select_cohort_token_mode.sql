-- Toronto restaurants with categories read as a comma-separated list.
SELECT business_id, name, city, categories
FROM business
WHERE list_contains(list_transform(string_split(categories, ','), lambda x: trim(x, ' ')), 'Restaurants')
  AND contains(city, 'Toronto')
