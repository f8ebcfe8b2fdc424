-- Current reviews with missing or impossible helpfulness votes, one row per reason.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
reasons AS (
  SELECT review_id, 'missing' AS reason, helpfulness_numerator, helpfulness_denominator FROM current
  WHERE helpfulness_numerator IS NULL OR helpfulness_denominator IS NULL
  UNION ALL
  SELECT review_id, 'negative', helpfulness_numerator, helpfulness_denominator FROM current
  WHERE helpfulness_numerator < 0 OR helpfulness_denominator < 0
  UNION ALL
  SELECT review_id, 'numerator_above_denominator', helpfulness_numerator, helpfulness_denominator FROM current
  WHERE helpfulness_numerator > helpfulness_denominator
)
SELECT * FROM reasons
