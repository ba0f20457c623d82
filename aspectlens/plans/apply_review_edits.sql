-- Current reviews after edits (ordered by edited_at, edit_id) and deletions.
WITH e AS (
  SELECT review_id,
         max(CAST(lower(trim(action, ' ')) = 'delete' AS INTEGER)) AS deleted,
         arg_max(stars, (edited_at, edit_id)) FILTER (WHERE stars IS NOT NULL) AS e_stars,
         arg_max(text, (edited_at, edit_id)) FILTER (WHERE text IS NOT NULL) AS e_text,
         max(edited_at) AS last_edited_at
  FROM review_edit GROUP BY review_id
)
SELECT r.review_id, r.business_id, r.user_id, coalesce(e.e_stars, r.stars) AS stars,
       coalesce(e.e_text, r.text) AS text, r.date, e.last_edited_at
FROM (SELECT DISTINCT * FROM review) r LEFT JOIN e ON e.review_id = r.review_id
WHERE coalesce(e.deleted, 0) = 0
