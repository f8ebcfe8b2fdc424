-- Every problem of every score row, one row per (score_id, reason).
WITH s AS (SELECT score_id, count(*) AS copies, any_value(run_id) AS run_id, any_value(review_id) AS review_id,
                  any_value(probability) AS p FROM model_scores GROUP BY score_id),
j AS (
  SELECT s.*, r.n_classes, r.run_id IS NOT NULL AS run_known,
         EXISTS (SELECT 1 FROM review_feed f WHERE f.review_id = s.review_id) AS review_known
  FROM s LEFT JOIN scoring_runs r USING (run_id)
)
SELECT score_id, 'repeated' AS reason FROM j WHERE copies > 1
UNION ALL SELECT score_id, 'unknown_run' FROM j WHERE NOT run_known
UNION ALL SELECT score_id, 'orphan_review' FROM j WHERE NOT review_known
UNION ALL SELECT score_id, 'null_probability' FROM j WHERE p IS NULL
UNION ALL SELECT score_id, 'wrong_length' FROM j WHERE p IS NOT NULL AND n_classes IS NOT NULL AND len(p) <> n_classes
UNION ALL SELECT score_id, 'nan' FROM j WHERE p IS NOT NULL AND list_bool_or(list_transform(p, lambda x: isnan(x)))
UNION ALL SELECT score_id, 'out_of_range' FROM j
  WHERE p IS NOT NULL AND list_bool_or(list_transform(p, lambda x: NOT isnan(x) AND (x < 0 OR x > 1)))
UNION ALL SELECT score_id, 'bad_sum' FROM j
  WHERE p IS NOT NULL AND abs(coalesce(list_sum(list_filter(p, lambda x: NOT isnan(x))), 0) - 1) > 1e-4
