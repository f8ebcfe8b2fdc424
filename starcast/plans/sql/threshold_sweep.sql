-- Cascade cost and quality at thresholds 0.50 to 0.95 for run 102 (rows with a label).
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
base AS (
  SELECT r.ml_prediction, r.confidence, a.rating, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label
  FROM per_run r LEFT JOIN answer a USING (review_id) LEFT JOIN current c USING (review_id)
  WHERE r.run_id = 102
),
labelled AS (SELECT * FROM base WHERE label IS NOT NULL),
t AS (SELECT CAST(t AS DOUBLE) AS threshold FROM (VALUES (0.5), (0.55), (0.6), (0.65), (0.7), (0.75), (0.8), (0.85), (0.9), (0.95)) v(t))
SELECT t.threshold,
       count(*) FILTER (WHERE NOT coalesce(l.confidence >= t.threshold, false)) AS sent,
       count(*) FILTER (WHERE NOT coalesce(l.confidence >= t.threshold, false)) / count(*) AS sent_share,
       CASE WHEN count(*) FILTER (WHERE l.confidence >= t.threshold) > 0 THEN
         count(*) FILTER (WHERE l.confidence >= t.threshold AND l.ml_prediction = l.label)
         / count(*) FILTER (WHERE l.confidence >= t.threshold) END AS high_accuracy,
       count(*) FILTER (WHERE (CASE WHEN l.confidence >= t.threshold THEN l.ml_prediction ELSE l.rating END) = l.label)
         / count(*) AS cascade_accuracy
FROM t CROSS JOIN labelled l
GROUP BY t.threshold
