-- Run 102's latest scoring per review; confident rows keep their prediction, the others take
-- the parsed rating of the review's latest classifier answer (null if none, failed or unparsable).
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
routed AS (SELECT review_id, ml_prediction, confidence, CASE WHEN confidence >= 0.8 THEN 'high' ELSE 'low' END AS route FROM per_run WHERE run_id = 102)
SELECT r.review_id, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label, r.ml_prediction, r.confidence, r.route,
       CASE WHEN r.route = 'high' THEN r.ml_prediction ELSE a.rating END AS final_prediction
FROM routed r LEFT JOIN answer a USING (review_id) LEFT JOIN current c USING (review_id)
