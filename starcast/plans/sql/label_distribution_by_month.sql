-- Star label counts of current reviews per review month and their share of the month.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
c AS (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS DATE) AS month, CASE WHEN (CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END) BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END END AS label FROM current),
g AS (SELECT month, label, count(*) AS reviews FROM c GROUP BY month, label)
SELECT month, label, reviews, reviews / sum(reviews) OVER (PARTITION BY month) AS share FROM g
