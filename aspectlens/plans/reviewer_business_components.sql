-- Businesses connected through shared reviewers, labelled by the smallest id reachable.
WITH RECURSIVE links AS (
  SELECT DISTINCT user_id, business_id FROM review
  WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM business)
),
neighbours AS (
  SELECT DISTINCT a.business_id AS src, b.business_id AS dst
  FROM links a JOIN links b ON a.user_id = b.user_id
),
reach(src, dst) AS (
  SELECT src, dst FROM neighbours
  UNION
  SELECT r.src, n.dst FROM reach r JOIN neighbours n ON r.dst = n.src
),
labelled AS (SELECT src AS business_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT business_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM labelled
