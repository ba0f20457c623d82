-- Lexicon sentiment of corpus reviews with booster and negation rules.
WITH corpus AS (
  SELECT business_id, review_id,
         lower(regexp_replace(text, '[-()"#/@;:<>{}`+=~|.!?,]' || chr(10) || '''[^A-Z0-9-]', '', 'g')) AS text
  FROM (SELECT DISTINCT * FROM review) WHERE business_id IN (SELECT business_id FROM business WHERE contains(categories, 'Restaurants,') AND contains(city, 'Toronto'))
),
toks AS (
  SELECT review_id, business_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
  FROM (SELECT review_id, business_id,
               list_transform(regexp_extract_all(replace(text, '’', ''''), '[\pL'']+'), lambda x: lower(x)) AS t
        FROM corpus)
),
ctx AS (
  SELECT t.*, v.weight AS val,
         lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2, lag(tok, 3) OVER w AS p3
  FROM toks t LEFT JOIN (SELECT word, weight FROM word_list WHERE kind = 'valence' AND lang = 'en') v ON v.word = t.tok
  WINDOW w AS (PARTITION BY review_id ORDER BY pos)
),
adj AS (
  SELECT c.review_id,
         CASE WHEN val IS NULL THEN NULL ELSE
           (val + sign(val) * coalesce(bo.weight, 0))
           * CASE WHEN coalesce(list_contains((SELECT list(word) FROM word_list WHERE kind = 'negator' AND lang = 'en'), p1), false)
                    OR coalesce(list_contains((SELECT list(word) FROM word_list WHERE kind = 'negator' AND lang = 'en'), p2), false)
                    OR coalesce(list_contains((SELECT list(word) FROM word_list WHERE kind = 'negator' AND lang = 'en'), p3), false)
                  THEN -0.74 ELSE 1 END END AS v
  FROM ctx c LEFT JOIN (SELECT word, weight FROM word_list WHERE kind = 'booster' AND lang = 'en') bo ON bo.word = c.p1
),
agg AS (
  SELECT review_id, coalesce(sum(v), 0) AS s,
         coalesce(sum(v) FILTER (WHERE v > 0), 0) AS p,
         coalesce(sum(-v) FILTER (WHERE v < 0), 0) AS n,
         count(*) FILTER (WHERE v IS NULL) AS u
  FROM adj GROUP BY review_id
)
SELECT c.review_id, c.business_id,
       CASE WHEN a.review_id IS NULL OR a.p + a.n + a.u = 0 THEN 0.0 ELSE round(a.n / (a.p + a.n + a.u), 3) END AS negative,
       CASE WHEN a.review_id IS NULL OR a.p + a.n + a.u = 0 THEN 0.0 ELSE round(a.u / (a.p + a.n + a.u), 3) END AS neutral,
       CASE WHEN a.review_id IS NULL OR a.p + a.n + a.u = 0 THEN 0.0 ELSE round(a.p / (a.p + a.n + a.u), 3) END AS positive,
       CASE WHEN a.review_id IS NULL THEN 0.0 ELSE round(a.s / sqrt(a.s * a.s + 15), 4) END AS composite
FROM corpus c LEFT JOIN agg a ON a.review_id = c.review_id
