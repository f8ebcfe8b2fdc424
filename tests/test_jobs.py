"""Job-level laws on the sf0.01 tables: approximate answers, saved models, upserts, reports."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starcast.functions.text import tokenize
from starcast.operators.model import RatingModel
from starcast.operators.text_prep import preprocess
from starcast.plans import reviews, scoring, text, training, uploads


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_token_length_quantiles_within_rank_error(spark, tables):
    got = {r.score: r for r in text.approx_token_length_quantiles(spark, tables).collect()}
    rows = reviews.clean_reviews_frame(spark, tables).select("score", F.size(tokenize("text")).alias("n")).collect()
    by_label = defaultdict(list)
    for r in rows:
        by_label[r.score].append(r.n)
    for label, ns in by_label.items():
        ns.sort()
        n = len(ns)
        assert got[label].reviews == n
        for q, value in [(0.5, got[label].p50), (0.9, got[label].p90), (0.99, got[label].p99)]:
            ranks = [i + 1 for i, x in enumerate(ns) if x == value]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_approx_reviewers_within_error(spark, tables):
    got = {r.product_id: r for r in reviews.approx_distinct_reviewers_per_product(spark, tables).collect()}
    feed = reviews.feed(spark, tables).select("product_id", "user_id").collect()
    exact = defaultdict(set)
    rows = Counter()
    for r in feed:
        exact[r.product_id].add(r.user_id)
        rows[r.product_id] += 1
    for p, users in exact.items():
        assert got[p].deliveries == rows[p] and got[p].reviewers <= rows[p]
        n = len(users)
        assert abs(got[p].reviewers - n) <= (2 if n < 40 else 0.05 * n)


def test_saved_model_rescores_test_texts_identically(spark, tables):
    trained = training.train_and_score(spark, tables)
    loaded = RatingModel.load(trained.model_path)
    test_rows = {r.text: r for r in trained.scored_test.collect()}
    cur = reviews.current_reviews_view(spark, tables).select("review_id", "text")
    scored = loaded.transform(preprocess(cur, "text", min_tokens=None)).collect()
    matched = 0
    for r in scored:
        assert r.confidence is not None and 0 < r.confidence <= 1
        t = test_rows.get(r.text)
        if t is not None:
            matched += 1
            assert r.prediction == t.prediction and math.isclose(r.confidence, t.confidence, abs_tol=1e-9)
    assert matched > 0


def test_model_learns_stars_and_scores_every_test_row(spark, tables):
    rows = training.train_rating_model(spark, tables).collect()
    split = training.train_test_split(spark, tables).filter("split = 'test'").select("review_id").collect()
    assert Counter(r.review_id for r in rows) == Counter(r.review_id for r in split)
    assert {r.score for r in rows} - set(training.STARS)
    assert {r.prediction for r in rows} <= set(training.STARS)
    assert all(len(r.probability) == 5 and math.isclose(sum(r.probability), 1, abs_tol=1e-9) for r in rows)
    stars = [r for r in rows if r.score in training.STARS]
    commonest = Counter(r.score for r in stars).most_common(1)[0][1]
    assert sum(r.score == r.prediction for r in stars) >= commonest - 0.02 * len(stars)


def test_end_to_end_report_laws(spark, tables):
    rows = training.rate_reviews_end_to_end(spark, tables).collect()
    for stage in ("first", "cascade"):
        per = [r for r in rows if r.stage == stage and r.label is not None]
        overall = [r for r in rows if r.stage == stage and r.label is None]
        assert len(overall) == 1
        assert overall[0].total == sum(r.total for r in per)
        assert math.isclose(overall[0].weighted_recall, overall[0].accuracy, rel_tol=1e-12)
    first = {r.label: r.total for r in rows if r.stage == "first"}
    cascade = {r.label: r.total for r in rows if r.stage == "cascade"}
    assert first == cascade


def test_merge_uploads_laws(spark, tables):
    done = uploads.ingest(spark, tables)
    times = uploads.uploads(spark, tables).select("upload_id", "uploaded_at")
    current = reviews.current_reviews_view(spark, tables)
    merged = uploads.merge_upload_records(current, done.valid, times)
    again = uploads.merge_upload_records(merged, done.valid, times)
    cols = uploads.FEED_COLUMNS + ["origin", "upload_id"]
    assert Counter(merged.select(*cols).collect()) == Counter(again.select(*cols).collect())
    uploaded_ids = done.valid.select("review_id").distinct()
    untouched = current.join(uploaded_ids, "review_id", "left_anti").select(*uploads.FEED_COLUMNS)
    from_merge = merged.filter(F.col("origin") == "feed").join(uploaded_ids, "review_id", "left_anti")
    assert Counter(untouched.collect()) == Counter(from_merge.select(*uploads.FEED_COLUMNS).collect())
    assert merged.count() == merged.select("review_id").distinct().count()


def test_threshold_sweep_sends_more_as_threshold_grows(spark, tables):
    rows = sorted(scoring.threshold_sweep(spark, tables).collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in rows] == [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]
    assert all(a.sent <= b.sent for a, b in zip(rows, rows[1:]))


def test_cascade_keeps_confident_rows(spark, tables):
    rows = scoring.cascade_with_classifier(spark, tables).collect()
    assert all(r.final_prediction == r.ml_prediction for r in rows if r.route == "high")
    assert len({r.review_id for r in rows}) == len(rows)


def test_second_model_cost_report(spark, tables):
    got = {(r.mode, r.model_name, str(r.day)): r for r in scoring.second_model_cost_report(spark, tables).collect()}
    rows = scoring.answers(spark, tables).select(
        "mode", "model_name", F.date_format("answered_at", "yyyy-MM-dd").alias("day"), "error",
        "latency_ms").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.mode, r.model_name, r.day)].append(r)
    assert set(got) == set(groups)
    for key, calls in groups.items():
        g = got[key]
        assert g.calls == len(calls) and g.failed == sum(c.error is not None for c in calls)
        lat = sorted(c.latency_ms for c in calls if c.latency_ms is not None)
        for q, value in [(0.5, g.p50_latency_ms), (0.9, g.p90_latency_ms)]:
            if not lat:
                assert value is None
                continue
            ranks = [i + 1 for i, x in enumerate(lat) if x == value]
            assert ranks and min(abs(rk - q * len(lat)) for rk in ranks) <= 0.001 * len(lat) + 1
