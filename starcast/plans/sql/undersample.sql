-- Train rows with 1 to 5 stars kept when largest / smallest class reaches 20: each row of class c kept when the
-- first 32 bits of md5('42:undersample:' || key) over 2^32 fall below smallest / n_c.
WITH c AS (SELECT review_id, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score, text FROM review_feed),
kept AS (SELECT * FROM c WHERE score IS NOT NULL AND text IS NOT NULL),
clean AS (SELECT min(review_id) AS review_id, score, text FROM kept GROUP BY score, text),
pre AS (
  SELECT review_id, score,
         CASE WHEN ('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM clean
  WHERE len(regexp_extract_all(lower(replace(trim(text, ' '), 'İ', 'i' || chr(775))), '[a-z0-9_]+')) >= 20
),
train AS (SELECT * FROM pre WHERE split = 'train' AND score BETWEEN 1 AND 5),
counts AS (SELECT score, count(*) AS n FROM train GROUP BY score),
stats AS (SELECT min(n) AS m, max(n) AS mx FROM counts)
SELECT t.review_id, t.score
FROM train t JOIN counts k USING (score), stats s
WHERE s.mx / s.m < 20
   OR ('0x' || substr(md5('42:undersample:' || CAST(t.review_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < s.m / k.n
