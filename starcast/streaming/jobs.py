"""Streaming jobs of the rating system.

Each ``start_*`` function takes a streaming DataFrame (and static tables where
needed), output and checkpoint folders and an optional ``trigger`` (keyword
arguments of ``DataStreamWriter.trigger``; by default it processes what has
landed and stops), and returns the started query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.scores import cast_score, star_label
from starcast.operators import text_prep
from starcast.operators.cascade import cascade_with_answers, cascade_with_model
from starcast.operators.confidence import THRESHOLD, route_column, with_prediction
from starcast.operators.inference import ModelLoader
from starcast.operators.model import RatingModel, newest_model_path
from starcast.operators.reports import MICROS_PER_DAY, review_day
from starcast.session import limit_listing
from starcast.sources import csv_uploads
from starcast.streaming.sinks import write_batch, write_latest

# Process what has landed, then stop; pass e.g. {"processingTime": "1 minute"} to keep running.
CATCH_UP = {"availableNow": True}


def run_until_caught_up(query_starter: Callable[[], StreamingQuery]) -> None:
    """Start a query whose trigger is ``availableNow`` and wait until it stops."""
    query = query_starter()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_deliveries(feed_stream: DataFrame) -> DataFrame:
    """Feed deliveries with exact repeats removed.

    The keys met so far are kept as state without an end, because a row may
    arrive any time after newer ones and must not be taken for a late repeat.
    """
    return feed_stream.dropDuplicates(["review_id", "loaded_at"])


def distinct_scores(score_stream: DataFrame) -> DataFrame:
    """Score rows with repeated score_ids removed, however late they arrive."""
    return score_stream.dropDuplicates(["score_id", "scored_at"])


def start_route_scores(score_stream: DataFrame, runs: DataFrame, high_path: str, low_path: str,
                       checkpoint: str, threshold: float = THRESHOLD,
                       trigger: dict | None = None) -> StreamingQuery:
    """Route each distinct scoring to a high or a low sink table."""
    routed = with_prediction(distinct_scores(score_stream), runs) \
        .withColumn("route", route_column("confidence", threshold))
    cols = ["score_id", "run_id", "review_id", "scored_at", "ml_prediction", "confidence", "route"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*cols).persist()
        write_batch(batch.filter(F.col("route") == "high"), batch_id, high_path)
        write_batch(batch.filter(F.col("route") == "low"), batch_id, low_path)
        batch.unpersist()

    return (routed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CATCH_UP)).start())


def start_current_reviews(feed_stream: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of deliveries into the current-review table.

    Read it with ``read_latest``, key review_id and order loaded_at.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_latest(batch, batch_id, table_path, ["review_id"], ["loaded_at"])

    return (feed_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CATCH_UP)).start())


def start_daily_label_counts(feed_stream: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running deliveries per (review day, star label); late deliveries still count.

    The counts are state keyed by day and label (bounded by calendar days x
    labels); every batch's updated counts are added to the table, where the
    largest count of a day and label is the current one.
    """
    counts = distinct_deliveries(feed_stream).groupBy(
        review_day().alias("day"), star_label("score").alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_latest(batch, batch_id, table_path, ["day", "label"], ["deliveries"])

    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


def start_routing_counts_by_hour(score_stream: DataFrame, runs: DataFrame, table_path: str,
                                 checkpoint: str, threshold: float = THRESHOLD,
                                 trigger: dict | None = None) -> StreamingQuery:
    """High and low counts per run and UTC hour of scoring.

    Hours stay open for late scores; of an hour's written counts the one with the
    largest total is current.
    """
    routed = with_prediction(distinct_scores(score_stream), runs) \
        .withColumn("route", route_column("confidence", threshold))
    counts = routed.groupBy("run_id", F.window("scored_at", "1 hour").alias("w")).agg(
        F.count_if(F.col("route") == "high").cast("bigint").alias("high"),
        F.count_if(F.col("route") == "low").cast("bigint").alias("low"))
    out = counts.select("run_id", F.col("w.start").alias("hour"), "high", "low",
                        (F.col("high") + F.col("low")).alias("total"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_latest(batch, batch_id, table_path, ["run_id", "hour"], ["total"])

    return (out.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())


def start_late_deliveries(feed_stream: DataFrame, path: str, checkpoint: str,
                          late_days: float = 30.0,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append deliveries that arrive more than ``late_days`` after their review day."""
    lag_days = (F.unix_micros("loaded_at") - F.col("time") * 1_000_000) / F.lit(float(MICROS_PER_DAY))
    late = distinct_deliveries(feed_stream).select(
        "review_id", "loaded_at", "time", lag_days.alias("lag_days")).filter(F.col("lag_days") > late_days)
    return (late.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .option("path", path).outputMode("append").trigger(**(trigger or CATCH_UP)).start())


def start_preprocess_reviews(feed_stream: DataFrame, path: str, checkpoint: str,
                             min_tokens: int = text_prep.MIN_TOKENS,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append every delivery's prepared tokens and stems as it arrives."""
    rows = distinct_deliveries(feed_stream).select(
        "review_id", "loaded_at", cast_score("score").alias("score"), "text") \
        .filter(F.col("score").isNotNull() & F.col("text").isNotNull())
    prepared = text_prep.preprocess(rows, "text", min_tokens).select(
        "review_id", "loaded_at", "score", "tokens", "stems")
    return (prepared.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .option("path", path).outputMode("append").trigger(**(trigger or CATCH_UP)).start())


def start_cascade(score_stream: DataFrame, runs: DataFrame, path: str, checkpoint: str,
                  answers: DataFrame | None = None, mode: str = "classifier",
                  texts: DataFrame | None = None, loader: ModelLoader | None = None,
                  threshold: float = THRESHOLD,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run the confidence cascade on arriving scores.

    The second stage is either a log of recorded ``answers`` (joined on
    review_id) or a live model (``loader``) fed the review ``texts``; only
    low-confidence rows reach it.  Each micro-batch is written under its batch
    id, so a committed batch is never sent to the model again after a restart
    and a replayed one replaces its own output.
    """
    if answers is None and (loader is None or texts is None):
        raise ValueError("give either answers or a model loader with texts")
    preds = with_prediction(distinct_scores(score_stream), runs)
    cols = ["score_id", "run_id", "review_id", "route", "ml_prediction", "final_prediction"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if answers is not None:
            low = batch.filter(route_column("confidence", threshold) == "low").select("review_id").distinct()
            merged = cascade_with_answers(batch, answers.join(low, "review_id", "left_semi"), mode, threshold)
        else:
            merged = cascade_with_model(batch.join(texts, "review_id", "left"), "text", loader, mode,
                                        threshold)
        write_batch(merged.select(*cols), batch_id, path)
        batch.unpersist()

    return (preds.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CATCH_UP)).start())


def start_ingest_uploads(file_stream: DataFrame, valid_path: str, quarantine_path: str,
                         checkpoint: str, upload_id_pattern: str = r"upload_id=(\d+)",
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse and validate upload files as they land; each file is processed once.

    ``file_stream`` is a whole-text file stream (one row per file) with the
    file's path in ``_metadata.file_path``; the upload id is taken from the
    path with ``upload_id_pattern``.
    """
    limit_listing(file_stream.sparkSession)
    files = file_stream.select(
        F.regexp_extract(F.col("_metadata.file_path"), upload_id_pattern, 1).cast("bigint").alias("upload_id"),
        F.col("value").alias("body"))
    records = csv_uploads.parse_upload_records(files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, quarantine = csv_uploads.validate_records(batch)
        write_batch(valid, batch_id, valid_path)
        write_batch(quarantine, batch_id, quarantine_path)
        batch.unpersist()

    return (records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CATCH_UP)).start())


def start_score_new_reviews(feed_stream: DataFrame, registry: str, path: str,
                            checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Score arriving deliveries with the registry's current model.

    Each micro-batch looks up the registry's newest model; when it is another, the
    model is loaded (never refitted) and used from that batch on, so a
    retrained model is swapped in while the stream runs.  Writes are per batch
    id, so a replayed batch replaces its own output.
    """
    loaded: dict[str, RatingModel] = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        model_path = newest_model_path(spark, registry)
        if model_path not in loaded:
            loaded.clear()
            loaded[model_path] = RatingModel.load(model_path)
        prepared = text_prep.preprocess(batch, "text", None)
        scored = loaded[model_path].transform(prepared).select(
            "review_id", "loaded_at", "prediction", "confidence",
            F.lit(model_path).alias("model_path"))
        write_batch(scored, batch_id, path)

    # A micro-batch is planned before the sink is called, so unused columns have to go here.
    deliveries = distinct_deliveries(feed_stream.select("review_id", "loaded_at", "text"))
    return (deliveries.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start())
