-- Distinct deliveries with at least 20 word tokens.
WITH d AS (SELECT DISTINCT * FROM review_feed),
n AS (SELECT review_id, loaded_at, score, text,
             CAST(coalesce(len(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')), 0) AS INTEGER) AS n_tokens FROM d)
SELECT * FROM n WHERE n_tokens >= 20
