-- Per run, stage (first, classifier, generator) and label: totals, correct and accuracy;
-- per run and stage a label-null row with accuracy and support-weighted F1.
WITH preds AS (
  SELECT s.score_id, s.run_id, s.review_id, s.scored_at,
         CASE WHEN NOT bad THEN CAST(r.first_class + list_position(s.probability, list_max(s.probability)) - 1 AS INTEGER) END AS ml_prediction,
         CASE WHEN NOT bad THEN list_max(s.probability) END AS confidence
  FROM (SELECT *, (probability IS NULL OR len(probability) = 0
                   OR list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))) AS bad
        FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)) s
  LEFT JOIN scoring_runs r USING (run_id)
),
per_run AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, review_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM preds
  ) WHERE rn = 1
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, mode ORDER BY answered_at DESC, answer_id DESC) AS rn
    FROM model_answers) WHERE rn = 1
),
cls AS (SELECT review_id, CASE WHEN error IS NULL AND regexp_extract(raw_output, '[0-9]', 0) <> '' THEN CAST(regexp_extract(raw_output, '[0-9]', 0) AS INTEGER) END AS rating
        FROM latest WHERE mode = 'classifier'),
gen AS (SELECT review_id, CASE WHEN error IS NULL AND regexp_extract(raw_output, '(^|[^A-Za-z0-9_])([1-5])($|[^A-Za-z0-9_])', 2) <> '' THEN CAST(regexp_extract(raw_output, '(^|[^A-Za-z0-9_])([1-5])($|[^A-Za-z0-9_])', 2) AS INTEGER) END AS rating
        FROM latest WHERE mode = 'generator'),
rows AS (
  SELECT p.run_id, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label, p.ml_prediction, p.confidence >= 0.8 AS high,
         c.rating AS cls_rating, g.rating AS gen_rating
  FROM per_run p JOIN current USING (review_id)
  LEFT JOIN cls c USING (review_id) LEFT JOIN gen g USING (review_id)
),
pairs AS (
  SELECT run_id, 'first' AS stage, label, ml_prediction AS prediction FROM rows WHERE label IS NOT NULL
  UNION ALL
  SELECT run_id, 'classifier', label, CASE WHEN high THEN ml_prediction ELSE cls_rating END FROM rows WHERE label IS NOT NULL
  UNION ALL
  SELECT run_id, 'generator', label, CASE WHEN high THEN ml_prediction ELSE gen_rating END FROM rows WHERE label IS NOT NULL
),
conf AS (SELECT run_id, stage, label, prediction, count(*) AS n FROM pairs GROUP BY ALL),
classes AS (SELECT run_id, stage, label AS c FROM conf UNION SELECT run_id, stage, prediction FROM conf WHERE prediction IS NOT NULL),
per_class AS (
  SELECT k.run_id, k.stage, k.c,
         coalesce((SELECT sum(n) FROM conf f WHERE f.run_id = k.run_id AND f.stage = k.stage AND f.label = k.c), 0) AS support,
         coalesce((SELECT sum(n) FROM conf f WHERE f.run_id = k.run_id AND f.stage = k.stage AND f.prediction = k.c), 0) AS predicted,
         coalesce((SELECT sum(n) FROM conf f WHERE f.run_id = k.run_id AND f.stage = k.stage AND f.label = k.c AND f.prediction = k.c), 0) AS tp
  FROM classes k
),
scored AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per_class
),
f1 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM scored)
SELECT run_id, stage, label, count(*) AS total, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy, CAST(NULL AS DOUBLE) AS weighted_f1
FROM pairs GROUP BY run_id, stage, label
UNION ALL
SELECT run_id, stage, CAST(NULL AS INTEGER), CAST(sum(support) AS BIGINT), CAST(sum(tp) AS BIGINT),
       sum(tp) / sum(support), sum(support * f1) / sum(support)
FROM f1 WHERE support > 0 GROUP BY run_id, stage
