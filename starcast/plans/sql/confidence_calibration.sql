-- Accuracy against mean confidence per run and tenth of confidence (reviews with a label).
WITH preds AS (
  SELECT s.score_id, s.run_id, s.review_id, s.scored_at,
         CASE WHEN NOT bad THEN CAST(r.first_class + list_position(s.probability, list_max(s.probability)) - 1 AS INTEGER) END AS ml_prediction,
         CASE WHEN NOT bad THEN list_max(s.probability) END AS confidence
  FROM (SELECT *, (probability IS NULL OR len(probability) = 0
                   OR list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))) AS bad
        FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)) s
  LEFT JOIN scoring_runs r USING (run_id)
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM review_feed)
  ) WHERE rn = 1
),
labelled AS (
  SELECT p.run_id, p.ml_prediction, p.confidence, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label
  FROM preds p JOIN current c USING (review_id)
),
binned AS (
  SELECT *, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin FROM labelled
  WHERE label IS NOT NULL AND confidence IS NOT NULL
)
SELECT run_id, bin, bin / 10.0 AS bin_low, count(*) AS rows, avg(confidence) AS mean_confidence,
       count(*) FILTER (WHERE ml_prediction = label) AS correct,
       count(*) FILTER (WHERE ml_prediction = label) / count(*) AS accuracy
FROM binned GROUP BY run_id, bin
