-- Latest delivery of every review, with its number of distinct deliveries and first arrival.
WITH deliveries AS (SELECT DISTINCT * FROM review_feed),
ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY review_id) AS versions,
         min(loaded_at) OVER (PARTITION BY review_id) AS first_loaded_at,
         row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
  FROM deliveries
)
SELECT review_id, product_id, user_id, profile_name, helpfulness_numerator, helpfulness_denominator,
       score, time, summary, text, variant, loaded_at, versions, first_loaded_at
FROM ranked WHERE rn = 1
