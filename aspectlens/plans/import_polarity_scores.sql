-- Lexicon rows with a validity flag.
SELECT id AS business_id, review_id, negative, neutral, positive, composite,
       NOT (negative < 0 OR negative > 1 OR neutral < 0 OR neutral > 1 OR positive < 0 OR positive > 1
            OR (composite IS NOT NULL AND (composite < -1 OR composite > 1))
            OR (abs(round(negative * 10000) + round(neutral * 10000) + round(positive * 10000) - 10000) > 100
                AND round(negative * 10000) + round(neutral * 10000) + round(positive * 10000) <> 0)) AS valid
FROM (SELECT DISTINCT * FROM polarity_score)
