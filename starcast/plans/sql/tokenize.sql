-- Word tokens (lower-cased runs of ASCII letters, digits and underscore) of every distinct delivery.
WITH d AS (SELECT DISTINCT * FROM review_feed)
SELECT review_id, loaded_at, coalesce(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+'), []) AS tokens,
       CAST(coalesce(len(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')), 0) AS INTEGER) AS n_tokens
FROM d
