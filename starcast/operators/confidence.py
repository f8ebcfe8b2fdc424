"""First-stage predictions: class and confidence, routing and run comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.versions import latest_per_key

THRESHOLD = 0.80


def _bad_probabilities(p: Column) -> Column:
    return p.isNull() | (F.size(p) == 0) | F.exists(p, lambda x: x.isNull() | F.isnan(x))


def with_prediction(scores: DataFrame, runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ml_prediction and confidence to (already distinct) score rows.

    ml_prediction = first_class of the run + position of the largest
    probability (first on ties); confidence = that probability.  Null, empty
    or NaN-holding probabilities give nulls.  The run table is tiny and joins
    by broadcast when its size estimate is under Spark's threshold.  ``keep``
    names further columns of either table to hand on.
    """
    joined = scores.join(runs.select("run_id", "first_class"), "run_id", "left")
    p = F.col("probability")
    top = F.array_max(p)
    bad = _bad_probabilities(p)
    return joined.select(
        "score_id", "run_id", "review_id", "scored_at",
        F.when(~bad, F.col("first_class") + F.array_position(p, top).cast("int") - 1)
        .cast("int").alias("ml_prediction"),
        F.when(~bad, top).cast("double").alias("confidence"), *keep,
    )


def prediction_confidence(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Predicted class and confidence of each distinct scoring (repeats count once)."""
    return with_prediction(scores.dropDuplicates(["score_id"]), runs)


def route_column(confidence: str = "confidence", threshold: float = THRESHOLD) -> Column:
    """'high' when confidence >= threshold; null or NaN confidence is 'low'."""
    c = F.col(confidence)
    return F.when((c >= F.lit(threshold)) & ~F.isnan(c), F.lit("high")).otherwise(F.lit("low"))


def confidence_split(predictions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return predictions.withColumn("route", route_column("confidence", threshold))


def split_branches(predictions: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(high, low) branches; every row lands in exactly one."""
    routed = confidence_split(predictions, threshold)
    return routed.filter(F.col("route") == "high"), routed.filter(F.col("route") == "low")


def routing_counts(routed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """High and low rows (and the low share) in one aggregate."""
    agg = routed.groupBy(*(by or [])).agg(
        F.count_if(F.col("route") == "high").cast("bigint").alias("high"),
        F.count_if(F.col("route") == "low").cast("bigint").alias("low"))
    return agg.withColumn("low_share", (F.col("low") / (F.col("high") + F.col("low"))).cast("double"))


def latest_per_run_review(preds: DataFrame) -> DataFrame:
    """One scoring per (run, review): the latest scored_at, ties to the larger score_id."""
    keyed = preds.withColumn("__k", F.struct("run_id", "review_id"))
    return latest_per_key(keyed, "__k", ["scored_at", "score_id"]).drop("__k")


def latest_scores_per_review(preds: DataFrame) -> DataFrame:
    """Most recent scoring of every review, and how many runs scored it."""
    cols = ["score_id", "run_id", "scored_at", "ml_prediction", "confidence"]
    agg = preds.groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.struct("scored_at", "score_id")).alias("r"),
        F.count_distinct("run_id").cast("bigint").alias("runs"))
    return agg.select("review_id", *[F.col(f"r.{c}").alias(c) for c in cols], "runs")


def run_agreement(per_run: DataFrame) -> DataFrame:
    """Agreement of every ordered pair of runs on the reviews both scored.

    Each review becomes the list of its (run, prediction) entries, one per run.
    Reviews with equal lists are counted together first, so pairs of runs are
    only formed once per distinct list and not once per review.
    """
    entry = F.struct("run_id", F.col("ml_prediction").alias("p"))
    lists = per_run.groupBy("review_id").agg(F.array_sort(F.collect_list(entry)).alias("runs"))
    counted = lists.groupBy("runs").agg(F.count(F.lit(1)).alias("n"))
    a = counted.select("runs", "n", F.explode("runs").alias("a"))
    pairs = a.select("n", "a", F.explode(F.filter("runs", lambda r: r["run_id"] > F.col("a.run_id"))).alias("b"))
    both = F.col("a.p").isNotNull() & F.col("b.p").isNotNull()
    out = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("common"),
        F.sum(F.when(both, F.col("n")).otherwise(0)).alias("both_predicted"),
        F.sum(F.when(F.col("a.p") == F.col("b.p"), F.col("n")).otherwise(0)).alias("agree"))
    return out.withColumn("agreement", F.when(F.col("both_predicted") > 0,
                                              F.col("agree") / F.col("both_predicted")).cast("double"))


def calibration(labelled: DataFrame, bins: int = 10, by: list[str] | None = None) -> DataFrame:
    """Reliability of first-stage confidence: accuracy per confidence bin.

    Rows need ``label``, ``ml_prediction`` and ``confidence``; rows without a
    label or a confidence are left out.  Bin b holds confidences in
    [b / bins, (b + 1) / bins), with 1.0 in the last bin.  A well-calibrated
    model has accuracy close to the mean confidence in every bin, which is
    what makes a fixed routing threshold meaningful.
    """
    by = list(by or [])
    rows = labelled.filter(F.col("label").isNotNull() & F.col("confidence").isNotNull())
    b = F.least(F.floor(F.col("confidence") * bins).cast("int"), F.lit(bins - 1))
    agg = rows.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("confidence").cast("double").alias("mean_confidence"),
        F.count_if(F.col("ml_prediction") == F.col("label")).cast("bigint").alias("correct"))
    return agg.select(*by, "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"), "rows",
                      "mean_confidence", "correct",
                      (F.col("correct") / F.col("rows")).cast("double").alias("accuracy"))
