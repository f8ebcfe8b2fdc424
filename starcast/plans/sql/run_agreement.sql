-- Agreement of every pair of runs on the reviews both scored.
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
),
runs AS (SELECT DISTINCT run_id FROM per_run),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b FROM runs a JOIN runs b ON a.run_id < b.run_id),
both_scored AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.ml_prediction AS pa, b.ml_prediction AS pb
  FROM per_run a JOIN per_run b ON a.review_id = b.review_id AND a.run_id < b.run_id
)
SELECT p.run_a, p.run_b, count(s.run_a) AS common,
       count(*) FILTER (WHERE s.pa IS NOT NULL AND s.pb IS NOT NULL) AS both_predicted,
       count(*) FILTER (WHERE s.pa = s.pb) AS agree,
       CASE WHEN count(*) FILTER (WHERE s.pa IS NOT NULL AND s.pb IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE s.pa = s.pb) / count(*) FILTER (WHERE s.pa IS NOT NULL AND s.pb IS NOT NULL) END AS agreement
FROM pairs p LEFT JOIN both_scored s ON p.run_a = s.run_a AND p.run_b = s.run_b
GROUP BY p.run_a, p.run_b
