"""Jobs that split, rebalance, featurise, train and apply the rating model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import features, metrics, sampling
from starcast.operators.cascade import cascade_with_answers
from starcast.operators.model import RatingModel, count_terms, fit_rating_model, newest_model_path, publish_model
from starcast.operators.text_prep import preprocess
from starcast.plans.reviews import clean_reviews_frame, current_reviews_view
from starcast.plans.text import preprocess_reviews, preprocess_reviews_frame
from starcast.session import lasting_dir, new_job_dir
from starcast.sources.tables import MODEL_ANSWERS, read_table, write_table

RATIO = 0.8
SEED = 42
IMBALANCE_THRESHOLD = 20.0
STARS = (1, 2, 3, 4, 5)


def _split(pre: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the preprocessed reviews."""
    return sampling.train_test_split(pre, "review_id", RATIO, SEED)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each preprocessed review's side of the 80/20 split."""
    pre = preprocess_reviews_frame(spark, tables_dir)
    return pre.select("review_id", sampling.split_column("review_id", RATIO, SEED).alias("split"))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessed reviews per star label."""
    return sampling.class_counts(preprocess_reviews_frame(spark, tables_dir), "score")


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest over smallest class and each class's keep fraction."""
    return sampling.imbalance_ratio(sampling.class_counts(preprocess_reviews_frame(spark, tables_dir), "score"))


def undersample(spark: SparkSession, tables_dir: str,
                threshold: float = IMBALANCE_THRESHOLD) -> DataFrame:
    """Train rows kept by undersampling at ``threshold``; scores other than 1 to 5 are no classes."""
    rows = preprocess_reviews(spark, tables_dir, ["review_id", "score"])  # so nothing is stemmed
    train, _ = _split(rows.filter(F.col("score").isin(*STARS)))
    kept = sampling.undersample(train, "score", "review_id", threshold, SEED)
    return kept.select("review_id", "score")


def undersample_threshold_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows kept by undersampling at threshold 5."""
    return undersample(spark, tables_dir, threshold=5.0)


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts of every preprocessed review."""
    pre = preprocess_reviews_frame(spark, tables_dir).select("review_id", "stems")
    tf = features.term_frequencies(pre, "stems", "tf")
    return features.explode_vector(tf, ["review_id"], "tf", "bucket", "tf")


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequencies fitted on all preprocessed reviews."""
    pre = preprocess_reviews(spark, tables_dir, ["review_id", "stems"])
    model = features.fit_idf(features.term_frequencies(pre, "stems", "tf"))
    return spark.createDataFrame(features.idf_table(model), "bucket int, df bigint, idf double")


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts scaled by the fitted weights."""
    pre = preprocess_reviews(spark, tables_dir, ["review_id", "stems"])
    tf = features.term_frequencies(pre, "stems", "tf")
    scaled = features.fit_idf(tf, "tf", "tfidf").transform(tf)
    return features.explode_vector(scaled, ["review_id"], "tfidf", "bucket", "tfidf")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary and text TF-IDF, each with its own weights, in one feature vector."""
    clean = clean_reviews_frame(spark, tables_dir)
    summary = current_reviews_view(spark, tables_dir, ["summary"]).select("review_id", "summary")
    rows = clean.join(summary, "review_id", "left")
    for c in ("summary", "text"):
        rows = preprocess(rows, c, min_tokens=None, prefix=f"{c}_")
    rows = write_table(rows.select("review_id", "summary_stems", "text_stems"), new_job_dir(spark, "assemble_features"))
    fitted = features.text_features(["summary", "text"]).fit(rows)
    out = features.explode_vector(fitted.transform(rows), ["review_id"], "features")
    return out.filter(F.col("value") != 0.0)


@dataclass
class TrainedRatingModel:
    model: RatingModel
    model_path: str
    scored_test: DataFrame


def counted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preprocessed reviews with their terms counted, written once for all models fitted on them."""
    rows = preprocess_reviews_frame(spark, tables_dir).select("review_id", "score", "text", "stems")
    return write_table(count_terms(rows), new_job_dir(spark, "counted_reviews"))


def train_and_score(spark: SparkSession, tables_dir: str, threshold: float = IMBALANCE_THRESHOLD,
                    stars_only: bool = False, counted: DataFrame | None = None) -> TrainedRatingModel:
    """Split, rebalance train, fit on train only, save the model, score and write test.

    The model learns from 1 to 5 star reviews.  Stray scores (such as 0, 6 or -1)
    are so rare that rebalancing to them would leave next to nothing to learn
    from.  Test keeps them, unless ``stars_only`` is set.  ``counted`` are the
    :func:`counted_reviews`, if there are any already.
    """
    job_dir = new_job_dir(spark, "train_rating_model")
    pre = counted_reviews(spark, tables_dir) if counted is None else counted
    stars = F.col("score").isin(*STARS)
    train, test = _split(pre.filter(stars) if stars_only else pre)
    train = sampling.undersample(train.filter(stars), "score", "review_id", threshold, SEED)
    model = fit_rating_model(train, "score", "stems")
    model_path = f"{job_dir}/model"
    model.save(model_path)
    scored = model.transform(test).select("review_id", "score", "text", "prediction", "confidence",
                                          "probability")
    return TrainedRatingModel(model, model_path, write_table(scored, f"{job_dir}/scored_test"))


def train_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test rows of a model fitted on the rebalanced train rows, which is published."""
    trained = train_and_score(spark, tables_dir)
    publish_model(spark, lasting_dir(spark, "rating_models", tables_dir), trained.model_path)
    return trained.scored_test


def saved_rating_model(spark: SparkSession, tables_dir: str) -> RatingModel:
    """The rating model published last; one is trained only if there is none."""
    registry = lasting_dir(spark, "rating_models", tables_dir)
    if newest_model_path(spark, registry) is None:
        train_rating_model(spark, tables_dir)
    return RatingModel.load(newest_model_path(spark, registry))


def train_star_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test rows with 1 to 5 stars only, so that a report on them holds no stray scores."""
    return train_and_score(spark, tables_dir, stars_only=True).scored_test


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions and class probabilities of the fitted model for test rows."""
    return train_rating_model(spark, tables_dir).select("review_id", "prediction", "probability",
                                                        "confidence")


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting train's most frequent label (ties: smaller)."""
    pre = preprocess_reviews_frame(spark, tables_dir).select(
        "review_id", "score", sampling.split_column("review_id", RATIO, SEED).alias("split"))
    per_label = pre.groupBy("score").agg(
        F.count_if(F.col("split") == "train").alias("train_n"),
        F.count_if(F.col("split") == "test").alias("test_n"))
    best = F.max_by(F.col("score"), F.struct(F.col("train_n"), -F.col("score")))
    totals = per_label.agg(
        F.when(F.max("train_n") > 0, best).alias("majority"),
        F.sum("train_n").alias("train_rows"), F.sum("test_n").alias("test_rows"),
        F.max_by(F.col("test_n"), F.struct(F.col("train_n"), -F.col("score"))).alias("hits"))
    return totals.select(
        F.col("majority").cast("int"), F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.when(F.col("test_rows") > 0, F.col("hits") / F.col("test_rows")).cast("double").alias("accuracy"))


def batch_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current review with the saved model (loaded, never refitted)."""
    model = saved_rating_model(spark, tables_dir)
    cur = current_reviews_view(spark, tables_dir, ["text"]).select("review_id", "text")
    prepared = preprocess(cur, "text", min_tokens=None)
    scored = model.transform(prepared).select("review_id", "prediction", "confidence")
    return write_table(scored, new_job_dir(spark, "batch_score_history"))


def rate_stars_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rating job, tested on 1 to 5 star reviews only."""
    return rate_reviews_end_to_end(spark, tables_dir, stars_only=True)


def rate_reviews_end_to_end(spark: SparkSession, tables_dir: str, stars_only: bool = False) -> DataFrame:
    """The whole rating job, with recorded classifier answers as the second model."""
    scored = train_and_score(spark, tables_dir, stars_only=stars_only).scored_test.select(
        "review_id", F.col("score").alias("label"), F.col("prediction").alias("ml_prediction"),
        "confidence")
    answers = read_table(spark, tables_dir, MODEL_ANSWERS)
    final = cascade_with_answers(scored, answers, "classifier")
    stages = final.select("label", F.explode(F.array(
        F.struct(F.lit("first").alias("stage"), F.col("ml_prediction").alias("prediction")),
        F.struct(F.lit("cascade").alias("stage"), F.col("final_prediction").alias("prediction")),
    )).alias("s")).select("label", "s.stage", "s.prediction")
    return metrics.stage_report(stages, "label", "prediction", by=["stage"])


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reviews whose normalised text also occurs in train (optimistic accuracy)."""
    pre = preprocess_reviews_frame(spark, tables_dir).select(
        "review_id", "score", "text", sampling.split_column("review_id", RATIO, SEED).alias("split"))
    return sampling.split_leakage(pre)


def fit_balanced(train: DataFrame, balancing: str, regularisation: float) -> RatingModel:
    """A rating model with classes as they are ('none'), thinned ('undersample') or weighted ('weights')."""
    if balancing == "undersample":
        train = sampling.undersample(train, threshold=1.0, seed=SEED)
    if balancing != "weights":
        return fit_rating_model(train, reg_param=regularisation)
    counts = {r["label"]: r["reviews"] for r in sampling.class_counts(train).collect()}
    total = sum(counts.values())
    pairs = [F.lit(x) for label, n in counts.items() for x in (label, total / (len(counts) * n))]
    weighted = train.withColumn("weight", F.element_at(F.create_map(*pairs), F.col("score"))) if pairs else train
    return fit_rating_model(weighted, reg_param=regularisation, weight_col="weight")


def tune_rating_model(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Compare ways to balance and regularise the star model on train rows, then test the best one.

    Every train row is predicted by models that never saw its fold.  The setting
    with the largest weighted F1 is fitted again on all train rows, saved, and
    scored once on the test rows.
    """
    job_dir = new_job_dir(spark, "tune_rating_model")
    fold = F.floor(sampling.unit_hash("review_id", f"{SEED}:fold:") * folds)
    rows = count_terms(preprocess_reviews_frame(spark, tables_dir).filter(F.col("score").isin(*STARS)).select(
        "review_id", "score", "stems", sampling.split_column("review_id", RATIO, SEED).alias("split"), fold.alias("fold")))
    rows = write_table(rows, f"{job_dir}/reviews", ["split", "fold"])
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    settings = [(b, r) for b in ("none", "undersample", "weights") for r in (0.0, 0.1)]
    for balancing, regularisation in settings:
        for k in range(folds):
            model = fit_balanced(train.filter(F.col("fold") != k), balancing, regularisation)
            model.transform(train.filter(F.col("fold") == k)).select(
                F.lit(balancing).alias("balancing"), F.lit(regularisation).alias("regularisation"), "score",
                "prediction").write.mode("append").parquet(f"{job_dir}/predicted")
    by = ["balancing", "regularisation"]
    predicted = spark.read.parquet(f"{job_dir}/predicted")
    recalls = metrics.per_class_metrics(predicted, "score", "prediction", by).filter("support > 0").groupBy(*by).agg(
        F.avg("recall").alias("macro_recall"))
    report = write_table(metrics.classification_report(predicted, "score", "prediction", by).join(recalls, by),
                         f"{job_dir}/settings")
    f1 = {(r["balancing"], r["regularisation"]): r["weighted_f1"] for r in report.collect()}
    best = max(settings, key=f1.get)
    model = fit_balanced(train, *best)
    model.save(f"{job_dir}/model")
    tested = metrics.classification_report(model.transform(test), "score", "prediction").first()["weighted_f1"]
    chosen = (F.col("balancing") == best[0]) & (F.col("regularisation") == best[1])
    return report.select(*by, F.col("n").alias("rows"), "accuracy", "weighted_f1", "macro_recall",
                         chosen.alias("chosen"), F.when(chosen, F.lit(tested).cast("double")).alias("test_weighted_f1"))
