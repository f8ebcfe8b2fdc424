-- Most recent scoring of every review across runs, and how many runs scored it.
WITH preds AS (
  SELECT s.score_id, s.run_id, s.review_id, s.scored_at,
         CASE WHEN NOT bad THEN CAST(r.first_class + list_position(s.probability, list_max(s.probability)) - 1 AS INTEGER) END AS ml_prediction,
         CASE WHEN NOT bad THEN list_max(s.probability) END AS confidence
  FROM (SELECT *, (probability IS NULL OR len(probability) = 0
                   OR list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))) AS bad
        FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)) s
  LEFT JOIN scoring_runs r USING (run_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, score_id DESC) AS rn,
         count(DISTINCT run_id) OVER (PARTITION BY review_id) AS runs
  FROM preds
)
SELECT review_id, score_id, run_id, scored_at, ml_prediction, confidence, runs FROM ranked WHERE rn = 1
