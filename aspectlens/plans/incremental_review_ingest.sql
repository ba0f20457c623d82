-- Each review once: repeated rows of a review_id are exact copies.
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM review
