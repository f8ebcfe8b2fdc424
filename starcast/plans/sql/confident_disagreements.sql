-- Each run's latest scoring per review at confidence 0.95 or more that contradicts the 1-5 label.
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
labelled AS (
  SELECT p.run_id, p.review_id, c.product_id,
         CASE WHEN (CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END) BETWEEN 1 AND 5 THEN CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END END AS label,
         p.ml_prediction, p.confidence
  FROM per_run p JOIN current c USING (review_id)
)
SELECT run_id, review_id, product_id, label, ml_prediction, confidence, ml_prediction - label AS gap
FROM labelled
WHERE confidence >= 0.95 AND label IS NOT NULL AND ml_prediction IS NOT NULL AND ml_prediction <> label
