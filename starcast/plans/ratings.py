"""Jobs that rate reviews with several models, and the second model's work list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scores import cast_score, parse_classifier_label
from starcast.functions.text import combine_text_columns
from starcast.operators import cleaning, metrics, sampling
from starcast.operators.cascade import cascade_with_model, latest_answers
from starcast.operators.confidence import THRESHOLD, route_column
from starcast.operators.inference import ModelLoader
from starcast.operators.model import count_terms, fit_rating_model
from starcast.operators.text_prep import normalise_text, preprocess
from starcast.plans.reviews import current_reviews_view, feed
from starcast.plans.scoring import RUN_ID, answers, review_labels, run_predictions
from starcast.plans.text import preprocess_reviews_frame
from starcast.plans.training import IMBALANCE_THRESHOLD, RATIO, SEED, STARS, saved_rating_model
from starcast.session import new_job_dir
from starcast.sources import csv_uploads
from starcast.sources.tables import write_table


def ensemble_ratings(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """One rating per review from the first-stage model and both second models.

    Each model counts by the share of its ratings that equal the 1 to 5 star
    labels.  The first stage spreads its weight by its probabilities, a second
    model gives all of its weight to its star.
    """
    job_dir = new_job_dir(spark, "ensemble_ratings")
    rows = run_predictions(spark, tables_dir, run_id, ("first_class", "probability"))
    for mode in ("classifier", "generator"):
        given = latest_answers(answers(spark, tables_dir), mode)
        rows = rows.join(given.select("review_id", F.col("rating").alias(f"{mode}_rating")), "review_id", "left")
    rows = write_table(rows.join(review_labels(spark, tables_dir), "review_id", "left"), f"{job_dir}/models")
    models = ["ml_prediction", "classifier_rating", "generator_rating"]
    first, classifier, generator = rows.filter(F.col("label").isin(*STARS)).agg(*[
        F.coalesce(F.avg((F.col(m) == F.col("label")).cast("int")), F.lit(0.0)) for m in models]).first()

    def support(star: int):
        share = F.when(F.col("ml_prediction").isNotNull(), F.get("probability", F.lit(star) - F.col("first_class")))
        return (F.lit(first) * F.coalesce(share, F.lit(0.0))
                + F.when(F.col("classifier_rating") == star, F.lit(classifier)).otherwise(0.0)
                + F.when(F.col("generator_rating") == star, F.lit(generator)).otherwise(0.0))

    best = F.array_max(F.array(*[F.struct(support(s).alias("support"), F.lit(-s).alias("minus_star")) for s in STARS]))
    final = F.when(best["support"] > 0, -best["minus_star"]).cast("int")
    return write_table(rows.select("review_id", "label", *models, final.alias("final_prediction")), f"{job_dir}/ratings")


def second_model_work_list(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID,
                           threshold: float = THRESHOLD) -> DataFrame:
    """The distinct texts of unsure reviews, each with the rating already paid for, if any.

    Texts are compared trimmed and in lower case.  Written in two parts, ``sent=false``
    being the texts that the second model still has to rate.
    """
    low = run_predictions(spark, tables_dir, run_id).filter(
        route_column("confidence", threshold) == "low").select("review_id", F.lit(True).alias("low"))
    rating = F.struct("answered_at", "answer_id", parse_classifier_label("raw_output").alias("rating"))
    paid = answers(spark, tables_dir).filter(
        (F.col("mode") == "classifier") & parse_classifier_label("raw_output").isNotNull()).groupBy(
        "review_id").agg(F.max(rating).alias("answer"))
    texts = normalise_text(current_reviews_view(spark, tables_dir, ["text"]).select("review_id", "text"))
    per_text = (texts.filter(F.col("text") != "").join(low, "review_id", "left").join(paid, "review_id", "left")
                .filter(F.col("low") | F.col("answer").isNotNull())
                .groupBy("text").agg(F.array_sort(F.collect_set(F.when(F.col("low"), F.col("review_id")))).alias("review_ids"),
                                     F.max("answer")["rating"].alias("known_rating"))
                .filter(F.size("review_ids") > 0))
    path = new_job_dir(spark, "second_model_work_list")
    per_text.withColumn("sent", F.col("known_rating").isNotNull()).write.partitionBy("sent").parquet(path)
    return spark.read.schema(per_text.schema).parquet(path).select(*per_text.columns)


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a model of all earlier years' reviews rates each year's, beside always giving the commonest star."""
    job_dir = new_job_dir(spark, "yearly_backtest")
    times = current_reviews_view(spark, tables_dir, ["time"]).select("review_id", "time")
    year = F.year(F.date_from_unix_date(F.floor(F.col("time") / 86_400).cast("int")))
    rows = write_table(count_terms(
        preprocess_reviews_frame(spark, tables_dir).filter(F.col("score").isin(*STARS)).join(times, "review_id")
        .select("review_id", "score", "stems", year.alias("year")).filter("year IS NOT NULL")), f"{job_dir}/reviews", ["year"])
    counts = {}
    for r in rows.groupBy("year", "score").count().collect():
        counts.setdefault(r["year"], {})[r["score"]] = r["count"]
    years, before = sorted(counts), dict.fromkeys(STARS, 0)
    facts = []
    for this, following in zip(years, years[1:]):
        before = {star: n + counts[this].get(star, 0) for star, n in before.items()}
        commonest = max(STARS, key=lambda star: (before[star], -star))
        total = sum(counts[following].values())
        facts.append((following, sum(before.values()), total, counts[following].get(commonest, 0) / total))
        train = sampling.undersample(rows.filter(F.col("year") < following), threshold=IMBALANCE_THRESHOLD, seed=SEED)
        scored = fit_rating_model(train).transform(rows.filter(F.col("year") == following)).select(
            "year", "score", "prediction")
        scored.write.parquet(f"{job_dir}/scored/{following}")
    out = spark.createDataFrame(facts, "year int, train_rows bigint, test_rows bigint, majority_accuracy double")
    if not facts:
        return out.selectExpr("*", "0D AS accuracy", "0D AS weighted_f1")
    report = metrics.classification_report(spark.read.parquet(*[f"{job_dir}/scored/{f[0]}" for f in facts]),
                                           "score", "prediction", ["year"])
    return out.join(report.select("year", "accuracy", "weighted_f1"), "year")


def rate_reviews_by_summary_and_text(spark: SparkSession, tables_dir: str, second_model: ModelLoader) -> DataFrame:
    """The whole rating job on summary and text, with a live classifier for unsure reviews.

    The fitted model, the ratings with failed calls' errors, and the metrics before
    and after the second model are all written to the job's folder.
    """
    job_dir = new_job_dir(spark, "rate_reviews_by_summary_and_text")
    rows = feed(spark, tables_dir).select("review_id", cast_score("score").alias("score"), "summary", "text").dropna()
    rows = cleaning.dedup_keep_smallest(rows, ["score", "summary", "text"], "review_id")
    rows = preprocess(preprocess(rows, "text", prefix="text_"), "summary", min_tokens=None, prefix="summary_")
    prepared = write_table(rows.select("review_id", "score", "summary", "text", "summary_stems", "text_stems"),
                           f"{job_dir}/prepared")
    train, test = sampling.train_test_split(prepared, "review_id", RATIO, SEED)
    train = sampling.undersample(train.filter(F.col("score").isin(*STARS)), "score", "review_id", IMBALANCE_THRESHOLD, SEED)
    model = fit_rating_model(train, "score", ["summary_stems", "text_stems"])
    model.save(f"{job_dir}/model")
    scored = write_table(model.transform(test).select(
        "review_id", "score", combine_text_columns(["summary", "text"]).alias("combined"),
        F.col("prediction").alias("ml_prediction"), "confidence"), f"{job_dir}/scored")
    rated = write_table(cascade_with_model(scored, "combined", second_model, "classifier").select(
        "review_id", "score", "combined", "ml_prediction", "confidence", "final_prediction", "error"),
        f"{job_dir}/ratings")
    stages = rated.select("score", F.explode(F.create_map(
        F.lit("first"), "ml_prediction", F.lit("cascade"), "final_prediction")).alias("stage", "prediction"))
    metrics.stage_report(stages, "score", "prediction", ["stage"]).write.parquet(f"{job_dir}/metrics")
    return rated


def rate_csv_folder(spark: SparkSession, tables_dir: str, folder: str, second_model: ModelLoader) -> DataFrame:
    """Rate the reviews in a folder of ``<upload_id>.csv`` files.

    The model is the one saved for the reviews in ``tables_dir``; a live classifier
    rates what it is unsure of.  Bad records are written apart with their reasons.
    """
    job_dir = new_job_dir(spark, "rate_csv_folder")
    records = write_table(csv_uploads.read_csv_folder(spark, folder, r"(\d+)\.csv$"), f"{job_dir}/records")
    valid, quarantine = csv_uploads.validate_records(records)
    quarantine.write.parquet(f"{job_dir}/quarantine")
    texts = preprocess(valid.select("upload_id", "record_no", "review_id", F.coalesce("text", F.lit("")).alias("text")),
                       "text", min_tokens=None)
    scored = write_table(saved_rating_model(spark, tables_dir).transform(texts).select(
        "upload_id", "record_no", "review_id", "text", F.col("prediction").alias("ml_prediction"), "confidence"),
        f"{job_dir}/scored")
    return write_table(cascade_with_model(scored, "text", second_model, "classifier").select(
        *scored.columns, "final_prediction", "error"), f"{job_dir}/ratings")
