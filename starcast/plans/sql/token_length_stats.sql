-- Token counts of cleaned reviews per score.
WITH c AS (SELECT review_id, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score, text FROM review_feed),
kept AS (SELECT * FROM c WHERE score IS NOT NULL AND text IS NOT NULL),
clean AS (SELECT min(review_id) AS review_id, score, text FROM kept GROUP BY score, text),
n AS (SELECT score, len(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS n FROM clean)
SELECT score, count(*) AS reviews, count(*) FILTER (WHERE n < 20) AS short_reviews,
       CAST(min(n) AS INTEGER) AS min_tokens, CAST(max(n) AS INTEGER) AS max_tokens, avg(n) AS mean_tokens
FROM n GROUP BY score
