-- Key, integer score and raw text; rows with a null score or text removed unless that
-- column is more than 70% null; one row per (score, text) with the smallest review_id.
WITH c AS (SELECT review_id, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score, text FROM review_feed),
r AS (SELECT avg(CAST(score IS NULL AS INTEGER)) AS score_nulls, avg(CAST(text IS NULL AS INTEGER)) AS text_nulls FROM c),
kept AS (
  SELECT c.* FROM c, r
  WHERE (r.score_nulls > 0.7 OR c.score IS NOT NULL) AND (r.text_nulls > 0.7 OR c.text IS NOT NULL)
)
SELECT min(review_id) AS review_id, score, text FROM kept GROUP BY score, text
