"""Jobs that fit many models read, for each, only the rows that it learns from, with their terms counted."""

import pytest
from pyspark.ml.feature import HashingTF

from starcast.operators import features
from starcast.plans import ratings, training
from starcast.sources.tables import write_table


@pytest.fixture(scope="module")
def reviews(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reviews"))
    # Made-up reviews of three years: long enough to be kept, all different, with one and five stars.
    spark.range(240).selectExpr(
        "id AS review_id", "if(id % 2 = 0, '1', '5') AS score", "1400000000 + (id % 3) * 31600000 AS time",
        "concat(repeat(if(id % 2 = 0, 'awful ', 'lovely '), 25), id) AS text", "timestamp_seconds(id) AS loaded_at",
    ).write.parquet(f"{folder}/review_feed.parquet")
    return folder


@pytest.fixture
def hashed(monkeypatch):
    """Calls that hash terms."""
    calls = []

    class Counting(HashingTF):
        def _transform(self, dataset):
            calls.append(self.getOutputCol())
            return super()._transform(dataset)

    monkeypatch.setattr(features, "HashingTF", Counting)
    monkeypatch.setattr("starcast.operators.model.HashingTF", Counting)
    return calls


def test_backtest_counts_terms_once(spark, reviews, hashed):
    rows = ratings.yearly_backtest(spark, reviews).orderBy("year").collect()
    assert [(r.year, r.train_rows, r.test_rows, r.accuracy) for r in rows] == [(2015, 80, 80, 1.0), (2016, 160, 80, 1.0)]
    assert len(hashed) == 1


def test_tuning_counts_terms_once(spark, reviews, hashed):
    rows = training.tune_rating_model(spark, reviews).collect()
    assert len(rows) == 6 and len({r.rows for r in rows}) == 1 and [r.test_weighted_f1 for r in rows if r.chosen] == [1.0]
    assert len(hashed) == 1


def test_filtered_reads_skip_other_rows_files(spark, tmp_path):
    rows = spark.range(40).selectExpr("id", "cast(id % 4 AS int) AS year")
    table = write_table(rows, f"{tmp_path}/t", ["year"])
    assert table.dtypes == rows.dtypes and table.count() == 40
    # Files of other years that can't be read any more do no harm.
    for file in tmp_path.glob("t/year=[23]/part-*"):
        file.write_text("spoilt for the test")
    assert sorted(r.id % 4 for r in table.filter("year < 2").collect()) == [0] * 10 + [1] * 10
