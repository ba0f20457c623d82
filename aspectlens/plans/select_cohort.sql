-- Toronto restaurants by case-sensitive substring tests.
SELECT business_id, name, city, categories
FROM business
WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto')
