"""Tables and models that outlive a run: merging again changes nothing, broken-off work is made good."""

import uuid

from starcast.operators.model import newest_model_path, publish_model
from starcast.plans import reviews, training
from starcast.session import lasting_dir, new_job_dir
from starcast.sources.tables import merge_new_rows
from starcast.streaming.sinks import compact, read_latest, write_latest

KEY, ORDER = ["review_id"], ["version"]


def rows(spark, *values):
    return spark.createDataFrame(list(values), "review_id long, version int, text string")


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merging_again_adds_nothing_and_completes_a_broken_merge(spark):
    path = new_job_dir(spark, "merge")
    batch = rows(spark, (1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (None, 1, "no id"), (3, None, "no version"))
    # Only part of a first merge was published.
    merge_new_rows(rows(spark, (2, 1, "b")), path, KEY + ORDER)
    first = content(merge_new_rows(batch, path, KEY + ORDER))
    assert len(first) == 4
    assert content(merge_new_rows(batch, path, KEY + ORDER)) == first


def test_replayed_batch_replaces_its_own_attempt(spark):
    path = new_job_dir(spark, "stream")
    write_latest(rows(spark, (1, 1, "old"), (2, 5, "kept")), 0, path, KEY, ORDER)
    # The second batch breaks off after part of its rows and is replayed whole.
    write_latest(rows(spark, (1, 2, "new")), 1, path, KEY, ORDER)
    write_latest(rows(spark, (1, 2, "new"), (2, 4, "late"), (3, 1, "c")), 1, path, KEY, ORDER)
    want = [(1, 2, "new"), (2, 5, "kept"), (3, 1, "c")]
    assert content(read_latest(spark, path, KEY, ORDER)) == want
    compact(spark, path, f"{path}-small", KEY, ORDER)
    assert content(spark.read.parquet(f"{path}-small").drop("batch_id")) == want


def test_current_reviews_run_twice(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = content(reviews.current_reviews(spark, tables))
    stored = reviews.stored_deliveries(spark, tables).count()
    assert content(reviews.current_reviews(spark, tables)) == first
    assert reviews.stored_deliveries(spark, tables).count() == stored


def test_newest_published_model_counts(spark):
    registry = new_job_dir(spark, "registry")
    assert newest_model_path(spark, registry) is None
    for name in ("first", "second"):
        publish_model(spark, registry, name)
        assert newest_model_path(spark, registry) == name


def test_scoring_history_trains_once(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    fits = []
    train = training.train_and_score
    monkeypatch.setattr(training, "train_and_score", lambda *a, **k: fits.append(a) or train(*a, **k))
    own = f"rating_models-{uuid.uuid4().hex}"
    monkeypatch.setattr(training, "lasting_dir", lambda s, name, folder: lasting_dir(s, own, folder))
    first = content(training.batch_score_history(spark, tables))
    assert content(training.batch_score_history(spark, tables)) == first
    assert len(fits) == 1
