-- Accuracy and support-weighted F1, precision and recall of the run-102 classifier cascade.
WITH preds AS (
  SELECT s.score_id, s.run_id, s.review_id, s.scored_at,
         CASE WHEN NOT bad THEN CAST(r.first_class + list_position(s.probability, list_max(s.probability)) - 1 AS INTEGER) END AS ml_prediction,
         CASE WHEN NOT bad THEN list_max(s.probability) END AS confidence
  FROM (SELECT *, (probability IS NULL OR len(probability) = 0
                   OR list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))) AS bad
        FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)) s
  LEFT JOIN scoring_runs r USING (run_id)
), per_run AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, review_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM preds
  ) WHERE rn = 1
), current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
answer AS (
  SELECT review_id, CASE WHEN error IS NULL THEN CASE WHEN regexp_extract(raw_output, '[0-9]', 0) <> '' THEN CAST(regexp_extract(raw_output, '[0-9]', 0) AS INTEGER) END END AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY answered_at DESC, answer_id DESC) AS rn
    FROM model_answers WHERE mode = 'classifier') WHERE rn = 1
),
routed AS (SELECT review_id, ml_prediction, confidence, CASE WHEN confidence >= 0.8 THEN 'high' ELSE 'low' END AS route FROM per_run WHERE run_id = 102),
cascade AS (
SELECT r.review_id, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label, r.ml_prediction, r.confidence, r.route,
       CASE WHEN r.route = 'high' THEN r.ml_prediction ELSE a.rating END AS final_prediction
FROM routed r LEFT JOIN answer a USING (review_id) LEFT JOIN current c USING (review_id)
),
pairs AS (SELECT label, final_prediction AS prediction FROM cascade WHERE label IS NOT NULL),
conf AS (SELECT label, prediction, count(*) AS n FROM pairs GROUP BY label, prediction),
classes AS (SELECT label AS c FROM conf UNION SELECT prediction FROM conf WHERE prediction IS NOT NULL),
per_class AS (
  SELECT k.c AS class_label,
         coalesce((SELECT sum(n) FROM conf WHERE label = k.c), 0) AS support,
         coalesce((SELECT sum(n) FROM conf WHERE prediction = k.c), 0) AS predicted,
         coalesce((SELECT sum(n) FROM conf WHERE label = k.c AND prediction = k.c), 0) AS tp
  FROM classes k
),
metrics AS (
  SELECT class_label, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted, CAST(tp AS BIGINT) AS tp,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per_class
),
with_f1 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM metrics)
SELECT CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
       sum(support * f1) / sum(support) AS weighted_f1, sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * recall) / sum(support) AS weighted_recall
FROM with_f1 WHERE support > 0
