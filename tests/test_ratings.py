"""Jobs that combine models, on rows small enough to work out by hand (all made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from starcast.plans import ratings
from starcast.session import new_job_dir


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_job_dir(spark, "made_up")
    time = "timestamp'2024-01-01 00:00:00'"
    reviews = [(1, "5", " Same Text"), (2, "4", "same text  "), (3, "1", "other"), (4, "2", "  "), (5, "5", None)]
    spark.createDataFrame(reviews, "review_id long, score string, text string").selectExpr(
        "*", f"{time} AS loaded_at").write.parquet(f"{folder}/review_feed.parquet")
    spark.createDataFrame([(102, 1)], "run_id long, first_class int").write.parquet(f"{folder}/scoring_runs.parquet")
    scores = [(1, [0.0, 0.0, 0.0, 0.4, 0.6]), (2, [0.0, 0.0, 0.0, 0.7, 0.3]), (3, [0.1, 0.9, 0.0, 0.0, 0.0]),
              (4, [0.5, 0.5, 0.0, 0.0, 0.0]), (5, None)]
    spark.createDataFrame(scores, "review_id long, probability array<double>").selectExpr(
        "review_id AS score_id", "102L AS run_id", "review_id", "probability", f"{time} AS scored_at",
    ).write.parquet(f"{folder}/model_scores.parquet")
    answers = [(1, 3, "classifier", "1 star"), (2, 2, "classifier", "4 stars"), (3, 2, "classifier", None),
               (4, 4, "generator", "2")]
    spark.createDataFrame(answers, "answer_id long, review_id long, mode string, raw_output string").select(
        "*", F.lit(None).cast("string").alias("error"), F.expr(time).alias("answered_at")).write.parquet(
        f"{folder}/model_answers.parquet")
    return folder


def test_ensemble_weighs_models_by_their_hits(spark, tables):
    got = {r.review_id: r for r in ratings.ensemble_ratings(spark, tables).collect()}
    # The first stage is right on 2 of 4 labelled reviews, the classifier (its newest answers) on 1 of 1.
    assert {k: r.final_prediction for k, r in got.items()} == {1: 5, 2: 4, 3: 1, 4: 2, 5: None}
    assert got[3].ml_prediction == 2 and got[3].classifier_rating == 1


def test_work_list_has_each_text_once(spark, tables):
    got = [tuple(r) for r in ratings.second_model_work_list(spark, tables).collect()]
    assert got == [("same text", [1, 2], 4)]
