-- BM25 ranking of Toronto restaurant reviews for three questions.
WITH stops AS (SELECT list(word) AS w FROM word_list WHERE kind = 'stop' AND lang = 'en'),
docs AS (
  SELECT review_id, business_id, text,
         coalesce(list_filter(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)),
                              lambda x: NOT list_contains(stops.w, x)), []) AS tokens
  FROM (SELECT DISTINCT review_id, business_id, text FROM review), stops
  WHERE business_id IN (SELECT business_id FROM business WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
),
size AS (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM docs),
asked AS (
  SELECT DISTINCT question, word FROM (
    SELECT question, unnest(string_split(question, ' ')) AS word
    FROM (VALUES ('cold food'), ('rude staff'), ('great value for the money')) q(question)), stops
  WHERE NOT list_contains(stops.w, word)
),
hits AS (
  SELECT question, word, review_id, len(tokens) AS l, len(list_filter(tokens, lambda x: x = word)) AS f
  FROM docs, asked WHERE list_contains(tokens, word)
),
spread AS (SELECT word, count(DISTINCT review_id) AS d FROM hits GROUP BY word),
scored AS (
  SELECT question, review_id,
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 9) AS score
  FROM hits JOIN spread USING (word), size GROUP BY question, review_id
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY question ORDER BY score DESC, review_id) AS INTEGER) AS rank FROM scored)
SELECT question, rank, ranked.review_id, business_id, score,
       lower(regexp_replace(text, '[-()"#/@;:<>{}`+=~|.!?,]\n''[^A-Z0-9-]', '', 'g')) AS text
FROM ranked JOIN docs ON docs.review_id = ranked.review_id WHERE rank <= 20
