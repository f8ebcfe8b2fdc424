"""Validation of first-stage model output, as a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM_TOLERANCE = 1e-4


def score_row_problems(scores: DataFrame, runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per (score_id, reason) found.

    Reasons: repeated, unknown_run, orphan_review, null_probability,
    wrong_length, nan, out_of_range, bad_sum.  Checks on the probability are
    skipped when it is null.  Repeats collapse in a hash aggregate on score_id;
    runs and review keys are attached with outer joins on their keys.
    """
    per_score = scores.groupBy("score_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("run_id").alias("run_id"), F.first("review_id").alias("review_id"),
        F.first("probability").alias("probability"))
    known_runs = runs.select("run_id", "n_classes", F.lit(True).alias("run_known"))
    review_keys = reviews.select("review_id").distinct().withColumn("review_known", F.lit(True))
    rows = per_score.join(known_runs, "run_id", "left").join(review_keys, "review_id", "left")
    p = F.col("probability")
    has_p = p.isNotNull()
    finite = F.filter(p, lambda x: ~F.isnan(x))
    total = F.aggregate(finite, F.lit(0.0), lambda acc, x: acc + x)
    reasons = F.array_compact(F.array(
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("run_known").isNull(), F.lit("unknown_run")),
        F.when(F.col("review_known").isNull(), F.lit("orphan_review")),
        F.when(~has_p, F.lit("null_probability")),
        F.when(has_p & F.col("n_classes").isNotNull() & (F.size(p) != F.col("n_classes")),
               F.lit("wrong_length")),
        F.when(has_p & F.exists(p, lambda x: F.isnan(x)), F.lit("nan")),
        F.when(has_p & F.exists(p, lambda x: ~F.isnan(x) & ((x < 0) | (x > 1))), F.lit("out_of_range")),
        F.when(has_p & (F.abs(total - 1.0) > SUM_TOLERANCE), F.lit("bad_sum")),
    ))
    return rows.select("score_id", F.explode(reasons).alias("reason"))
