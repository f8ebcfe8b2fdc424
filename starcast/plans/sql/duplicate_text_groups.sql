-- Texts one user posted under two or more products.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
)
SELECT user_id, text, count(*) AS reviews, count(DISTINCT product_id) AS products,
       min(review_id) AS first_review_id, count(DISTINCT score) AS scores
FROM current WHERE text IS NOT NULL
GROUP BY user_id, text HAVING count(DISTINCT product_id) >= 2
