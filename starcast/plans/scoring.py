"""Jobs over first-stage scores and second-model answers: routing, cascades, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scores import (cast_score, parse_classifier_label, parse_generator_answer,
                                      parse_rating, star_label)
from starcast.operators import confidence, metrics, validation
from starcast.operators.calibration import calibrate, fit_calibration
from starcast.operators.cascade import cascade_with_answers, latest_answers
from starcast.operators.reports import review_month
from starcast.operators.versions import latest_per_key
from starcast.plans.reviews import current_reviews_view, feed
from starcast.session import new_job_dir
from starcast.sources.tables import MODEL_ANSWERS, MODEL_SCORES, SCORING_RUNS, read_table, write_table

RUN_ID = 102
SWEEP = [round(0.50 + 0.05 * i, 2) for i in range(10)]


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scorings with ml_prediction, confidence and scored_at."""
    return confidence.prediction_confidence(read_table(spark, tables_dir, MODEL_SCORES),
                                            read_table(spark, tables_dir, SCORING_RUNS))


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded second-model answers, one row per call."""
    return read_table(spark, tables_dir, MODEL_ANSWERS)


def prediction_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class and confidence of every distinct first-stage scoring."""
    return predictions(spark, tables_dir).drop("scored_at")


def confidence_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring routed to the high or the low branch at 0.80."""
    routed = confidence.confidence_split(predictions(spark, tables_dir))
    return routed.select("score_id", "run_id", "review_id", "confidence", "route")


def routing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and low rows per scoring run: how much work the second model gets."""
    return confidence.routing_counts(confidence.confidence_split(predictions(spark, tables_dir)), ["run_id"])


def latest_scores_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent scoring of every review across runs."""
    return confidence.latest_scores_per_review(predictions(spark, tables_dir))


def run_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two scoring runs predict the same star for the same review."""
    return confidence.run_agreement(run_predictions(spark, tables_dir, None))


def confidence_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean confidence and low share per run and review month."""
    routed = confidence.confidence_split(predictions(spark, tables_dir))
    cur = current_reviews_view(spark, tables_dir, ["time"]).select("review_id", "time")
    rows = routed.join(cur, "review_id").withColumn("month", review_month())
    return rows.groupBy("run_id", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.avg("confidence").cast("double").alias("mean_confidence"),
        (F.count_if(F.col("route") == "low") / F.count(F.lit(1))).cast("double").alias("low_share"))


def review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer label of every current review."""
    cur = current_reviews_view(spark, tables_dir, ["score"])
    return cur.select("review_id", cast_score("score").alias("label"))


def run_predictions(spark: SparkSession, tables_dir: str, run_id: int | None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One scoring per (run, review): the latest, ties to the larger score_id.

    Raw score rows are reduced first (copies of a score_id are identical, so
    no separate dedup shuffle is needed); the row-wise prediction and the tiny
    run table come after, on the reduced rows.  For a single run the reduction
    is keyed by review_id alone, so the result is already partitioned for the
    joins on review_id that follow.
    """
    scores = read_table(spark, tables_dir, MODEL_SCORES)
    runs = read_table(spark, tables_dir, SCORING_RUNS)
    if run_id is not None:
        latest = latest_per_key(scores.filter(F.col("run_id") == run_id), "review_id",
                                ["scored_at", "score_id"])
    else:
        latest = confidence.latest_per_run_review(scores)
    return confidence.with_prediction(latest, runs, keep)


CASCADE_COLUMNS = ["review_id", "label", "ml_prediction", "confidence", "route", "final_prediction"]


def cascade_frame(spark: SparkSession, tables_dir: str, mode: str, run_id: int = RUN_ID,
                  threshold: float = confidence.THRESHOLD) -> DataFrame:
    """One run's cascade with recorded answers of ``mode`` as the second model, with labels."""
    preds = run_predictions(spark, tables_dir, run_id).select("review_id", "ml_prediction", "confidence")
    merged = cascade_with_answers(preds, answers(spark, tables_dir), mode, threshold)
    labelled = merged.join(review_labels(spark, tables_dir), "review_id", "left")
    return labelled.select(*CASCADE_COLUMNS, "error")


def written_cascade(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """The cascade of run 102 as a table, each failed call with its error."""
    return write_table(cascade_frame(spark, tables_dir, mode), new_job_dir(spark, f"cascade_with_{mode}"))


def cascade_with_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascade for run 102; the merged predictions are written and returned."""
    return written_cascade(spark, tables_dir, "classifier").select(*CASCADE_COLUMNS)


def cascade_with_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascade for run 102 with recorded generator answers; written and returned."""
    return written_cascade(spark, tables_dir, "generator").select(*CASCADE_COLUMNS)


def calibrated_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascade of all runs in which a confidence of 0.80 means right four times out of five.

    Confidences are calibrated for each run and predicted star on the reviews with 1 to 5
    star labels.  The calibration is written beside the final predictions; ``calibrate``
    applies it to later scorings.
    """
    job_dir, group = new_job_dir(spark, "calibrated_cascade"), ["run_id", "ml_prediction"]
    scored = write_table(predictions(spark, tables_dir).drop("scored_at").join(
        review_labels(spark, tables_dir), "review_id", "left"), f"{job_dir}/scored")
    known = scored.filter(F.col("label").between(1, 5) & F.col("confidence").isNotNull())
    calibration = write_table(fit_calibration(
        known.withColumn("hit", (F.col("ml_prediction") == F.col("label")).cast("int")), group), f"{job_dir}/calibration")
    final = cascade_with_answers(calibrate(scored, calibration, group), answers(spark, tables_dir), "classifier",
                                 confidence="calibrated")
    return write_table(final, f"{job_dir}/predictions").select(
        "score_id", "run_id", "review_id", "label", "ml_prediction", "confidence", "calibrated", "route", "final_prediction")


def merge_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 102's confident and re-labelled branches recombined."""
    return cascade_frame(spark, tables_dir, "classifier").select(
        "review_id", "route", "ml_prediction", "final_prediction")


def _labelled_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier cascade of run 102, rows with a label only."""
    return cascade_frame(spark, tables_dir, "classifier").filter(F.col("label").isNotNull())


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall after the cascade."""
    rep = metrics.classification_report(_labelled_cascade(spark, tables_dir), "label", "final_prediction")
    return rep.drop("tp")


def classification_report_first_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report for the first-stage predictions."""
    rep = metrics.classification_report(_labelled_cascade(spark, tables_dir), "label", "ml_prediction")
    return rep.drop("tp")


def per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label recall after the cascade."""
    return metrics.per_class_accuracy(_labelled_cascade(spark, tables_dir), "label", "final_prediction")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (label, final prediction) pairs after the cascade."""
    return metrics.confusion_counts(_labelled_cascade(spark, tables_dir), "label", "final_prediction")


def confusion_matrix_first_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (label, first-stage prediction) pairs."""
    return metrics.confusion_counts(_labelled_cascade(spark, tables_dir), "label", "ml_prediction")


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class after the cascade."""
    return metrics.per_class_metrics(_labelled_cascade(spark, tables_dir), "label", "final_prediction")


def product_cascade_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-stage and cascade accuracy per product, to find badly served products."""
    rows = _labelled_cascade(spark, tables_dir)
    products = current_reviews_view(spark, tables_dir, ["product_id"]).select("review_id", "product_id")
    joined = rows.join(products, "review_id")
    agg = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("ml_prediction") == F.col("label")).cast("bigint").alias("first_correct"),
        F.count_if(F.col("final_prediction") == F.col("label")).cast("bigint").alias("cascade_correct"))
    return agg.select("product_id", "rows", "first_correct", "cascade_correct",
                      (F.col("first_correct") / F.col("rows")).cast("double").alias("first_accuracy"),
                      (F.col("cascade_correct") / F.col("rows")).cast("double").alias("cascade_accuracy"))


def cascade_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: accuracy before the cascade and after it with each second model.

    One pass: every run's latest scoring per review, both answer logs joined
    once, then the three stages as rows of one metrics aggregate.
    """
    routed = confidence.confidence_split(run_predictions(spark, tables_dir, None))
    ans = answers(spark, tables_dir)
    cls = latest_answers(ans, "classifier").select("review_id", F.col("rating").alias("cls_rating"))
    gen = latest_answers(ans, "generator").select("review_id", F.col("rating").alias("gen_rating"))
    rows = (routed.select("run_id", "review_id", "ml_prediction", "route")
            .join(cls, "review_id", "left").join(gen, "review_id", "left")
            .join(review_labels(spark, tables_dir), "review_id", "left")
            .filter(F.col("label").isNotNull()))
    high = F.col("route") == "high"
    stages = rows.select("run_id", "label", F.explode(F.array(
        F.struct(F.lit("first").alias("stage"), F.col("ml_prediction").alias("prediction")),
        F.struct(F.lit("classifier").alias("stage"),
                 F.when(high, F.col("ml_prediction")).otherwise(F.col("cls_rating")).alias("prediction")),
        F.struct(F.lit("generator").alias("stage"),
                 F.when(high, F.col("ml_prediction")).otherwise(F.col("gen_rating")).alias("prediction")),
    )).alias("s")).select("run_id", "label", "s.stage", "s.prediction")
    rep = metrics.stage_report(stages, "label", "prediction", by=["run_id", "stage"])
    return rep.select("run_id", "stage", "label", "total", "correct", "accuracy", "weighted_f1")


def threshold_sweep(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Cascade cost and quality at each threshold, from one aggregate over the rows."""
    ts = thresholds or SWEEP
    preds = run_predictions(spark, tables_dir, run_id).select("review_id", "ml_prediction", "confidence")
    cls = latest_answers(answers(spark, tables_dir), "classifier").select("review_id", "rating")
    rows = (preds.join(cls, "review_id", "left").join(review_labels(spark, tables_dir), "review_id", "left")
            .filter(F.col("label").isNotNull()))
    c = F.col("confidence")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(ts):
        hi = (c >= F.lit(t)) & ~F.isnan(c) & c.isNotNull()
        aggs += [
            F.count_if(~hi).alias(f"sent{i}"),
            F.count_if(hi).alias(f"high{i}"),
            F.count_if(hi & (F.col("ml_prediction") == F.col("label"))).alias(f"high_ok{i}"),
            F.count_if(F.when(hi, F.col("ml_prediction")).otherwise(F.col("rating")) == F.col("label"))
            .alias(f"ok{i}"),
        ]
    wide = rows.agg(*aggs)
    long = wide.select("rows", F.explode(F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"sent{i}").alias("sent"),
                 F.col(f"high{i}").alias("high"), F.col(f"high_ok{i}").alias("high_ok"),
                 F.col(f"ok{i}").alias("ok"))
        for i, t in enumerate(ts)])).alias("r"))
    def r(name):
        return F.col(f"r.{name}")

    return long.select(
        r("threshold").alias("threshold"), r("sent").cast("bigint").alias("sent"),
        F.when(F.col("rows") > 0, r("sent") / F.col("rows")).cast("double").alias("sent_share"),
        F.when(r("high") > 0, r("high_ok") / r("high")).cast("double").alias("high_accuracy"),
        F.when(F.col("rows") > 0, r("ok") / F.col("rows")).cast("double").alias("cascade_accuracy"))


def answer_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second model: failed calls, unparsable answers and each rating given."""
    ans = answers(spark, tables_dir)
    rating = F.when(F.col("mode") == "classifier", parse_rating(F.col("raw_output"), "classifier")) \
        .when(F.col("mode") == "generator", parse_rating(F.col("raw_output"), "generator"))
    outcome = F.when(F.col("error").isNotNull(), F.lit("failed")) \
        .when(rating.isNull(), F.lit("unparsed")).otherwise(rating.cast("string"))
    return ans.groupBy("mode", "model_name", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.avg("latency_ms").cast("double").alias("mean_latency_ms"))


def parse_classifier_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer rating of every classifier answer."""
    ans = answers(spark, tables_dir).filter(F.col("mode") == "classifier")
    return ans.select("answer_id", "review_id", parse_classifier_label("raw_output").alias("rating"))


def parse_generator_answer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-5 rating of every generator answer."""
    ans = answers(spark, tables_dir).filter(F.col("mode") == "generator")
    return ans.select("answer_id", "review_id", parse_generator_answer("raw_output").alias("rating"))


def score_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of bad score rows with their reasons, written and returned."""
    problems = validation.score_row_problems(
        read_table(spark, tables_dir, MODEL_SCORES), read_table(spark, tables_dir, SCORING_RUNS),
        feed(spark, tables_dir).select("review_id"))
    return write_table(problems, new_job_dir(spark, "score_quarantine"))


def confidence_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy against mean confidence per run and tenth of confidence."""
    labelled = predictions(spark, tables_dir).join(review_labels(spark, tables_dir), "review_id")
    return confidence.calibration(labelled, 10, ["run_id"])


def confident_disagreements(spark: SparkSession, tables_dir: str, min_confidence: float = 0.95) -> DataFrame:
    """Scorings at or above ``min_confidence`` that contradict the review's label.

    Each run's latest scoring per review is compared with the current label
    (1-5 only); these are the first places to look for label noise, since a
    confident model and the review's own rating disagree.
    """
    preds = run_predictions(spark, tables_dir, None)
    cur = current_reviews_view(spark, tables_dir, ["score", "product_id"]).select(
        "review_id", "product_id", star_label("score").alias("label"))
    rows = preds.join(cur, "review_id").filter(
        (F.col("confidence") >= min_confidence) & F.col("label").isNotNull()
        & F.col("ml_prediction").isNotNull() & (F.col("ml_prediction") != F.col("label")))
    return rows.select("run_id", "review_id", "product_id", "label", "ml_prediction", "confidence",
                       (F.col("ml_prediction") - F.col("label")).alias("gap"))


def second_model_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second model and UTC answer day: calls, failures and latency percentiles.

    Retries count as calls.  Latency percentiles are approximate (mergeable
    sketches, rank error at most 1/1000 of the day's calls) over calls that
    returned.
    """
    ans = answers(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("answered_at") / 86_400).cast("int"))
    agg = ans.groupBy("mode", "model_name", day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("failed"),
        F.percentile_approx("latency_ms", [0.5, 0.9], 1000).alias("q"),
        F.sum("latency_ms").cast("bigint").alias("total_latency_ms"))
    return agg.select("mode", "model_name", "day", "calls", "failed",
                      (F.col("failed") / F.col("calls")).cast("double").alias("failed_share"),
                      F.col("q")[0].cast("int").alias("p50_latency_ms"),
                      F.col("q")[1].cast("int").alias("p90_latency_ms"), "total_latency_ms")
