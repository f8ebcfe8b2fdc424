-- Confidence and low share per run and review month (reviews present in the feed only).
WITH preds AS (
  SELECT s.score_id, s.run_id, s.review_id, s.scored_at,
         CASE WHEN NOT bad THEN CAST(r.first_class + list_position(s.probability, list_max(s.probability)) - 1 AS INTEGER) END AS ml_prediction,
         CASE WHEN NOT bad THEN list_max(s.probability) END AS confidence
  FROM (SELECT *, (probability IS NULL OR len(probability) = 0
                   OR list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))) AS bad
        FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)) s
  LEFT JOIN scoring_runs r USING (run_id)
), current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
j AS (SELECT p.run_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS DATE) AS month, p.confidence, CASE WHEN p.confidence >= 0.8 THEN 'high' ELSE 'low' END AS route
      FROM preds p JOIN current c USING (review_id))
SELECT run_id, month, count(*) AS scored, avg(confidence) AS mean_confidence,
       count(*) FILTER (WHERE route = 'low') / count(*) AS low_share
FROM j GROUP BY run_id, month
