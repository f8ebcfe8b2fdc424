-- All runs' scorings, routed by calibrated confidence.  The closest non-decreasing function has at x the greatest,
-- over all starts up to x, of the least hit share of a span from that start to an end from x on.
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
answer AS (
  SELECT review_id, CASE WHEN error IS NULL THEN CASE WHEN regexp_extract(raw_output, '[0-9]', 0) <> '' THEN CAST(regexp_extract(raw_output, '[0-9]', 0) AS INTEGER) END END AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY answered_at DESC, answer_id DESC) AS rn
    FROM model_answers WHERE mode = 'classifier') WHERE rn = 1
),
labelled AS (SELECT p.*, CASE WHEN regexp_full_match(trim(score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label FROM preds p LEFT JOIN current c USING (review_id)),
points AS (
  SELECT run_id, ml_prediction, confidence, count(*) FILTER (ml_prediction = label) AS hits, count(*) AS n
  FROM labelled WHERE label BETWEEN 1 AND 5 AND confidence IS NOT NULL GROUP BY ALL
), sums AS (
  SELECT *, sum(hits) OVER w AS all_hits, sum(n) OVER w AS all_n FROM points
  WINDOW w AS (PARTITION BY run_id, ml_prediction ORDER BY confidence)
), spans AS (
  SELECT a.run_id, a.ml_prediction, a.confidence AS first, b.confidence AS last,
         (b.all_hits - a.all_hits + a.hits) / (b.all_n - a.all_n + a.n) AS share
  FROM sums a JOIN sums b ON a.run_id = b.run_id AND a.ml_prediction = b.ml_prediction AND a.confidence <= b.confidence
), least AS (
  SELECT *, min(share) OVER (PARTITION BY run_id, ml_prediction, first ORDER BY last DESC) AS share_from FROM spans
), fitted AS (
  SELECT run_id, ml_prediction, last AS confidence, max(share_from) AS calibrated FROM least GROUP BY ALL
), lowest AS (SELECT run_id, ml_prediction, min(calibrated) AS calibrated FROM fitted GROUP BY ALL),
final AS (
  SELECT p.*, CASE WHEN p.confidence IS NOT NULL THEN coalesce(f.calibrated, l.calibrated) END AS calibrated
  FROM labelled p
  ASOF LEFT JOIN fitted f ON p.run_id = f.run_id AND p.ml_prediction = f.ml_prediction AND p.confidence >= f.confidence
  LEFT JOIN lowest l ON p.run_id = l.run_id AND p.ml_prediction = l.ml_prediction
)
SELECT score_id, run_id, review_id, label, ml_prediction, confidence, calibrated,
       CASE WHEN calibrated >= 0.8 THEN 'high' ELSE 'low' END AS route,
       CASE WHEN calibrated >= 0.8 THEN ml_prediction ELSE rating END AS final_prediction
FROM final LEFT JOIN answer USING (review_id)
