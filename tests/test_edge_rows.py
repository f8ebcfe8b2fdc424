"""Rows that are easily lost: dense vectors, odd CSV bodies, late stream rows, large integers."""

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from starcast.operators.features import explode_vector
from starcast.operators.inference import rate_with_model
from starcast.sources.csv_uploads import split_records
from starcast.streaming import jobs


def test_dense_and_sparse_vectors_give_all_entries(spark):
    df = spark.createDataFrame([(1, Vectors.dense([0.5, 0.0, 2.0])), (2, Vectors.sparse(3, [1], [4.0]))], ["k", "v"])
    rows = {tuple(r) for r in explode_vector(df, ["k"], "v").filter("value <> 0").collect()}
    assert rows == {(1, 0, 0.5), (1, 2, 2.0), (2, 1, 4.0)}


def test_csv_long_field_stray_quote_and_lone_return():
    long = "x" * 200_000
    header, records, truncated = split_records(f'Id,Text\n1,{long}\n2,5" pipe\n3,a\rb\n')
    assert (header, truncated) == (["id", "text"], False)
    assert records == [["1", long], ["2", '5" pipe'], ["3", "a\rb"]]


def test_csv_cut_off_inside_quotes():
    assert split_records('Id,Text\n1,"a""b"\n2,"cut\noff') == (["id", "text"], [["1", 'a"b'], ["2", "cut\noff"]], True)


def test_each_loader_answers_for_itself_and_integers_stay(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([(big, "a"), (None, "b")], "n long, text string").coalesce(1)
    for stars in range(1, 6):
        rows = rate_with_model(df, "text", lambda stars=stars: lambda texts: [f"{stars} stars"] * len(texts),
                               "classifier").collect()
        assert {r.rating for r in rows} == {stars}
        assert {r.n for r in rows} == {big, None}


def test_stream_keeps_rows_ten_days_late(spark, tmp_path):
    schema = "review_id long, loaded_at timestamp, score string, time long"
    day = lambda d: f"timestamp'2024-01-{d} 00:00:00'"
    for i, d in enumerate((20, 10, 10)):  # a late row, and a repeat of it
        spark.range(1).select(F.lit(d).cast("long").alias("review_id"), F.expr(day(d)).alias("loaded_at"),
                              F.lit("5").alias("score"), F.lit(0).cast("long").alias("time")).write.parquet(
            f"{tmp_path}/in/part={i}")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
        jobs.run_until_caught_up(lambda: jobs.start_late_deliveries(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert sorted(r.review_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [10, 20]
