-- Star label profile of each product.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
c AS (SELECT product_id, CASE WHEN (CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END) BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END END AS label FROM current)
SELECT product_id, count(*) AS reviews,
       count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 2) AS n2,
       count(*) FILTER (WHERE label = 3) AS n3, count(*) FILTER (WHERE label = 4) AS n4,
       count(*) FILTER (WHERE label = 5) AS n5, count(*) FILTER (WHERE label IS NULL) AS invalid,
       avg(label) AS mean_label
FROM c GROUP BY product_id
