"""Operators on small hand-built tables, with odd rows, brute-force and property checks."""

import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from starcast.operators import cleaning, confidence, metrics, sampling, versions
from starcast.operators.cascade import cascade_with_answers, cascade_with_model, latest_answers
from starcast.operators import inference
from starcast.operators.inference import rate_with_model


def test_null_policy_drops_sparse_column_and_null_rows(spark):
    rows = []
    for i in range(10):
        a = i if i >= 8 else None          # 8 nulls -> ratio 0.8, dropped
        b = i if i >= 7 else None          # 7 nulls -> ratio 0.7, kept, costs its rows
        rows.append((a, b, i))
    df = spark.createDataFrame(rows, "a int, b int, c int")
    out = cleaning.apply_null_policy(df)
    assert out.columns == ["b", "c"]
    assert sorted(r["c"] for r in out.collect()) == [7, 8, 9]
    assert cleaning.sparse_columns(df) == ["a"]


def test_null_policy_on_empty_input(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert cleaning.apply_null_policy(df).count() == 0
    assert cleaning.drop_sparse_columns(df).columns == ["a", "b"]
    prof = cleaning.null_profile(df).collect()
    assert [(r.column_name, r.null_count, r.row_count, r.null_ratio) for r in prof] == \
        [("a", 0, 0, None), ("b", 0, 0, None)]


def test_dedup_keeps_case_variants_and_smallest_id(spark):
    df = spark.createDataFrame([(1, 5, "a"), (2, 5, "a"), (3, 4, "a"), (4, 5, "A"), (0, 5, " a")],
                               "id long, score int, text string")
    out = cleaning.dedup_keep_smallest(df, ["score", "text"], "id")
    assert sorted(tuple(r) for r in out.collect()) == [(0, 5, " a"), (1, 5, "a"), (3, 4, "a"), (4, 5, "A")]
    once = cleaning.dedup_rows(df.select("score", "text"))
    assert once.count() == 4 and cleaning.dedup_rows(once).count() == 4


def test_drop_columns_case_insensitive_and_unknown_names(spark):
    df = spark.createDataFrame([(1, "x", "y")], "Id long, Summary string, text string")
    assert cleaning.drop_columns(df, ["id", "SUMMARY", "nope"]).columns == ["text"]


def test_cast_column_rejects_unknown_target(spark):
    df = spark.createDataFrame([("4",)], "s string")
    with pytest.raises(ValueError):
        cleaning.cast_column(df, "s", "float")
    assert cleaning.cast_column(df, "s", "int").first()[0] == 4


def _deliveries(spark):
    # Made-up deliveries: review 1 corrected twice (one exact repeat), review 2 blanked later.
    rows = [(1, "t1", "2024-01-01 00:00:00"), (1, "t1", "2024-01-01 00:00:00"), (1, "t2", "2024-02-01 00:00:00"),
            (1, "t3", "2024-03-01 00:00:00"), (2, "x", "2024-01-05 00:00:00"), (2, None, "2024-01-06 00:00:00"),
            (3, "only", "2024-01-02 00:00:00")]
    return spark.createDataFrame(rows, "review_id long, text string, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))


def test_current_versions(spark):
    cur = {r.review_id: r for r in versions.current_versions(_deliveries(spark)).collect()}
    assert cur[1].text == "t3" and cur[1].versions == 3
    assert str(cur[1].first_loaded_at) == "2024-01-01 00:00:00"
    assert cur[2].text is None and cur[2].versions == 2
    assert cur[3].versions == 1


def test_upsert_is_order_independent_and_idempotent(spark):
    d = _deliveries(spark)
    whole = versions.latest_per_key(d, "review_id", ["loaded_at"])
    rows = d.collect()
    random.Random(7).shuffle(rows)
    first = spark.createDataFrame(rows[:3], d.schema)
    second = spark.createDataFrame(rows[3:], d.schema)
    merged = versions.upsert_latest(versions.latest_per_key(second, "review_id", ["loaded_at"]), first,
                                    "review_id", ["loaded_at"])
    again = versions.upsert_latest(merged, first, "review_id", ["loaded_at"])
    def by_id(rows):
        return sorted(rows, key=lambda r: r.review_id)

    assert by_id(whole.collect()) == by_id(merged.collect()) == by_id(again.collect())


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "review_id")
    train, test = sampling.train_test_split(df)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 5000
    assert abs(n_train - 0.8 * 5000) <= 4 * math.sqrt(0.16 * 5000) + 1
    assert train.join(test, "review_id").count() == 0
    shuffled, _ = sampling.train_test_split(df.repartition(13).orderBy(F.rand(3)))
    assert sorted(r[0] for r in shuffled.collect()) == sorted(r[0] for r in train.collect())
    fewer, _ = sampling.train_test_split(df.filter(F.col("review_id") % 2 == 0))
    assert {r[0] for r in fewer.collect()} == {r[0] for r in train.collect() if r[0] % 2 == 0}


def test_undersample_thins_only_when_ratio_reaches_threshold(spark):
    big = [(i, 5) for i in range(200)] + [(1000 + i, 1) for i in range(10)]
    df = spark.createDataFrame(big, "review_id long, score int")
    kept = sampling.undersample(df, "score", "review_id", threshold=20)
    counts = {r["score"]: r["count"] for r in kept.groupBy("score").count().collect()}
    assert counts[1] == 10
    p = 10 / 200
    assert abs(counts[5] - 200 * p) <= 4 * math.sqrt(200 * p * (1 - p)) + 1
    under = spark.createDataFrame(big[1:], "review_id long, score int")
    assert sampling.undersample(under, "score", "review_id", threshold=20).count() == 209
    assert sampling.undersample(df.limit(0), "score", "review_id").count() == 0


def test_imbalance_ratio(spark):
    counts = spark.createDataFrame([(1, 10), (5, 200), (3, 40)], "label int, reviews bigint")
    got = {r.label: (r.keep_fraction, r.ratio) for r in sampling.imbalance_ratio(counts).collect()}
    assert got == {1: (1.0, 20.0), 5: (0.05, 20.0), 3: (0.25, 20.0)}


PAIRS = [(1, 1), (1, 1), (1, 5), (2, 1), (3, 3), (3, None), (5, 5), (5, 5), (5, 5), (5, 5), (5, 4), (5, 3)]


def test_classification_report_example(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction int")
    r = metrics.classification_report(df).first()
    assert r.n == 12
    assert round(r.accuracy, 6) == 0.583333 and round(r.weighted_precision, 6) == 0.65
    assert round(r.weighted_recall, 6) == 0.583333 and round(r.weighted_f1, 6) == 0.613636
    per = {x.label: (x.correct, x.total) for x in metrics.per_class_accuracy(df).collect()}
    assert per == {1: (2, 3), 2: (0, 1), 3: (1, 2), 5: (4, 6)}


def test_classification_report_matches_spark_evaluator(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction int")
    ours = metrics.classification_report(df).first()
    as_double = df.select(F.col("label").cast("double"),
                          F.coalesce(F.col("prediction").cast("double"), F.lit(float("nan"))).alias("prediction"))
    for name, ours_value in [("accuracy", ours.accuracy), ("weightedPrecision", ours.weighted_precision),
                             ("weightedRecall", ours.weighted_recall), ("f1", ours.weighted_f1)]:
        theirs = MulticlassClassificationEvaluator(metricName=name).evaluate(as_double)
        assert math.isclose(ours_value, theirs, rel_tol=1e-9), name


def test_per_class_metrics_cover_predicted_only_classes(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction int")
    per = {r.class_label: r for r in metrics.per_class_metrics(df).collect()}
    assert set(per) == {1, 2, 3, 4, 5}
    assert per[4].support == 0 and per[4].predicted == 1 and per[4].f1 == 0.0
    assert per[2].recall == 0.0 and per[2].precision == 0.0


def test_empty_report_has_one_row(spark):
    df = spark.createDataFrame([], "label int, prediction int")
    r = metrics.classification_report(df).collect()
    assert len(r) == 1 and r[0].n == 0 and r[0].accuracy is None


def test_routing_edges(spark):
    df = spark.createDataFrame([(1, 0.80), (2, 0.7999), (3, None), (4, float("nan"))], "id int, confidence double")
    got = {r.id: r.route for r in confidence.confidence_split(df).collect()}
    assert got == {1: "high", 2: "low", 3: "low", 4: "low"}


def test_prediction_confidence_edges(spark):
    runs = spark.createDataFrame([(1, 1), (2, 0)], "run_id long, first_class int")
    scores = spark.createDataFrame([
        (10, 1, 7, [0.1, 0.6, 0.1, 0.1, 0.1]),
        (10, 1, 7, [0.1, 0.6, 0.1, 0.1, 0.1]),           # exact repeat
        (11, 2, 7, [0.0, 0.4, 0.4, 0.1, 0.05, 0.05]),    # tie: first position wins
        (12, 1, 8, None), (13, 1, 8, []), (14, 1, 8, [0.5, float("nan"), 0.5]),
        (15, 9, 8, [0.9, 0.1]),                          # unknown run
    ], "score_id long, run_id long, review_id long, probability array<double>") \
        .withColumn("scored_at", F.current_timestamp())
    got = {r.score_id: (r.ml_prediction, r.confidence) for r in
           confidence.prediction_confidence(scores, runs).collect()}
    assert got == {10: (2, 0.6), 11: (1, 0.4), 12: (None, None), 13: (None, None), 14: (None, None),
                   15: (None, 0.9)}


def _answers(spark):
    # Made-up second-model answers: review 2 retried, review 3 failed, review 4 unparsable.
    rows = [(1, 2, "classifier", "2 stars", None, "2024-01-01 00:00:00"),
            (2, 2, "classifier", "4 stars", None, "2024-01-02 00:00:00"),
            (3, 3, "classifier", None, "timeout", "2024-01-01 00:00:00"),
            (4, 4, "classifier", "stars", None, "2024-01-01 00:00:00"),
            (5, 1, "generator", "5", None, "2024-01-01 00:00:00")]
    return spark.createDataFrame(rows, "answer_id long, review_id long, mode string, raw_output string, "
                                       "error string, answered_at string") \
        .withColumn("answered_at", F.to_timestamp("answered_at"))


def test_cascade_with_answers(spark):
    preds = spark.createDataFrame([(1, 5, 0.9), (2, 5, 0.5), (3, 1, None), (4, 2, 0.1), (5, 3, 0.2)],
                                  "review_id long, ml_prediction int, confidence double")
    out = {r.review_id: (r.route, r.final_prediction) for r in
           cascade_with_answers(preds, _answers(spark), "classifier").collect()}
    assert out == {1: ("high", 5), 2: ("low", 4), 3: ("low", None), 4: ("low", None), 5: ("low", None)}
    latest = {r.review_id: r.rating for r in latest_answers(_answers(spark), "classifier").collect()}
    assert latest == {2: 4, 3: None, 4: None}


def flaky_model():
    """Made-up model: rates by text length and fails on texts containing 'boom'."""

    def predict(texts):
        out = []
        for t in texts:
            if t is not None and "boom" in t:
                raise RuntimeError("model crashed on this review")
            out.append(f"{1 + len(t or '') % 5} stars")
        return out

    return predict


def test_failed_call_nulls_only_its_row(spark):
    df = spark.createDataFrame([(i, "x" * i if i != 3 else "boom") for i in range(6)], "id int, text string")
    rated = {r.id: r for r in rate_with_model(df.coalesce(1), "text", flaky_model, "classifier",
                                              batch_size=4).collect()}
    assert rated[3].raw_output is None and rated[3].rating is None
    assert rated[3].error == "model crashed on this review"
    assert all(rated[i].error is None and rated[i].rating == 1 + i % 5 for i in range(6) if i != 3)


def failing_loader():
    raise RuntimeError("no model weights")


def test_no_low_rows_never_loads_the_model(spark):
    preds = spark.createDataFrame([(1, 5, 0.95, "t")], "review_id long, ml_prediction int, confidence double, text string")
    out = cascade_with_model(preds, "text", failing_loader, "classifier").collect()
    assert [(r.route, r.final_prediction) for r in out] == [("high", 5)]


def test_load_failure_fails_the_job(spark):
    preds = spark.createDataFrame([(1, 5, 0.5, "t")], "review_id long, ml_prediction int, confidence double, text string")
    with pytest.raises(Exception, match="no model weights"):
        cascade_with_model(preds, "text", failing_loader, "classifier").collect()


def test_inference_runs_above_the_confidence_filter(spark):
    preds = spark.createDataFrame([(1, 5, 0.5, "t")], "review_id long, ml_prediction int, confidence double, text string")
    plan = cascade_with_model(preds, "text", flaky_model, "classifier")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    python_at = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    assert any("Filter" in line and "confidence" in line for line in lines[python_at:])


def test_random_methods_keep_their_contracts(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "review_id").withColumn(
        "score", F.when(F.col("review_id") < 50, 1).otherwise(5))
    train, test = sampling.train_test_split(df, method="random")
    assert train.count() + test.count() == 2000 and train.join(test, "review_id").count() == 0
    kept = sampling.undersample(df, "score", "review_id", threshold=20, method="random")
    counts = {r["score"]: r["count"] for r in kept.groupBy("score").count().collect()}
    assert counts[1] == 50 and counts[5] < 200
    with pytest.raises(ValueError):
        sampling.train_test_split(df, method="stratified")


def test_equal_texts_are_sent_once_and_old_models_go(spark, tmp_path):
    # Made-up models that note in a file when they are loaded and what they are asked.
    def noting(number):
        def load():
            with open(tmp_path / "log", "a") as log:
                log.write(f"load {number}\n")

            def predict(texts):
                with open(tmp_path / "log", "a") as log:
                    log.writelines(f"ask {t}\n" for t in texts)
                return ["4 stars"] * len(texts)

            return predict

        return load

    df = spark.createDataFrame([(i, f"text {i % 3}" if i % 4 else None) for i in range(40)], "id int, text string").repartition(5)
    rated = rate_with_model(df, "text", noting(0), "classifier", min_partitions=1)
    assert {(r.text is None, r.rating) for r in rated.collect()} == {(True, 4), (False, 4)} and rated.count() == 40
    asked = [line for line in (tmp_path / "log").read_text().splitlines() if line.startswith("ask")]
    assert set(asked) == {"ask None", "ask text 0", "ask text 1", "ask text 2"} and len(asked) <= 8  # once for each of two actions
    inference._LOADED.clear()
    for number in (1, 2, 3, 3, 2):
        inference._model(noting(number), number)
    assert len(inference._LOADED) == inference.MODELS_KEPT and (tmp_path / "log").read_text().count("load") >= 4
    assert (tmp_path / "log").read_text().splitlines()[-3:] == ["load 1", "load 2", "load 3"]
