-- Ten highest tf x idf tokens per cohort restaurant.
WITH docs AS (
  SELECT review_id, business_id, list_filter(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)), lambda x: NOT list_contains(sw.w, x)) AS tokens
  FROM (SELECT DISTINCT * FROM review), (SELECT list(word) AS w FROM word_list WHERE kind = 'stop' AND lang = 'en') sw WHERE business_id IN (SELECT business_id FROM business WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
),
df AS (
  SELECT token, count(*) AS doc_freq FROM (SELECT DISTINCT review_id, unnest(tokens) AS token FROM docs)
  GROUP BY token
),
vocab AS (
  SELECT token, doc_freq, CAST(row_number() OVER (ORDER BY doc_freq DESC, token) - 1 AS INTEGER) AS term_index
  FROM df WHERE doc_freq >= 2 ORDER BY doc_freq DESC, token LIMIT 10000
),
idf AS (SELECT token, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1)) AS idf FROM vocab),
tf AS (SELECT business_id, token, count(*) AS tf FROM (SELECT business_id, unnest(tokens) AS token FROM docs) GROUP BY ALL),
r AS (
  SELECT tf.business_id, tf.token, tf.tf * idf.idf AS weight,
         row_number() OVER (PARTITION BY tf.business_id ORDER BY tf.tf * idf.idf DESC, tf.token) AS rank
  FROM tf JOIN idf ON idf.token = tf.token
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, token, weight FROM r WHERE rank <= 10
