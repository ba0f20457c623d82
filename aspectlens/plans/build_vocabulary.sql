-- Corpus vocabulary: doc_freq >= 2, top 10000 by doc_freq then token.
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
)
SELECT token, doc_freq, term_index FROM vocab
