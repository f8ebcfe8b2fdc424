-- The 100 users with most current reviews; ties to the smaller user_id.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
u AS (SELECT user_id, count(*) AS reviews, count(DISTINCT product_id) AS products FROM current GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, user_id) AS INTEGER) AS rank, user_id, reviews, products
FROM u ORDER BY reviews DESC, user_id LIMIT 100
