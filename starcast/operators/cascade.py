"""The confidence cascade: keep confident predictions, re-label the rest.

The second stage is either a live model (``rate_with_model`` on the executors)
or a log of answers recorded earlier for the same reviews, which is joined in
instead of calling the model again.  Either way only low-confidence rows reach
it, and a row's final prediction is the second stage's parsed rating, null
when there is no usable answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scores import parse_rating
from starcast.operators.confidence import THRESHOLD, route_column
from starcast.operators.inference import ModelLoader, rate_with_model
from starcast.operators.versions import latest_per_key


def latest_answers(answers: DataFrame, mode: str) -> DataFrame:
    """Latest recorded answer of ``mode`` per review (by answered_at, then answer_id).

    Columns: review_id, answer_id, raw_output, error, rating (null when the
    call failed or nothing parses).
    """
    picked = latest_per_key(
        answers.filter(F.col("mode") == mode)
        .select("review_id", "answer_id", "answered_at", "raw_output", "error"),
        "review_id", ["answered_at", "answer_id"])
    rating = F.when(F.col("error").isNull(), parse_rating(F.col("raw_output"), mode))
    return picked.select("review_id", "answer_id", "raw_output", "error", rating.alias("rating"))


def route(predictions: DataFrame, threshold: float = THRESHOLD, confidence: str = "confidence") -> DataFrame:
    return predictions.withColumn("route", route_column(confidence, threshold))


def merge_predictions(high: DataFrame, low: DataFrame, rating_col: str = "rating",
                      prediction_col: str = "ml_prediction") -> DataFrame:
    """Confident rows keep their prediction; re-labelled rows take their rating.

    Appended by column name; nothing is dropped or added.
    """
    h = high.withColumn("final_prediction", F.col(prediction_col).cast("int"))
    lo = low.withColumn("final_prediction", F.col(rating_col).cast("int")).drop(rating_col)
    return h.unionByName(lo, allowMissingColumns=True)


def cascade_with_answers(predictions: DataFrame, answers: DataFrame, mode: str,
                         threshold: float = THRESHOLD, key: str = "review_id",
                         confidence: str = "confidence") -> DataFrame:
    """Cascade whose second stage is a log of recorded answers keyed by review.

    One pass: the latest answers are joined on the key with the join itself
    restricted to low rows, so confident rows never pick up an answer and
    the predictions are not computed twice for two branches.  ``error`` keeps
    the message of a failed call.  ``confidence`` names the column to route by.
    """
    routed = route(predictions, threshold, confidence)
    ans = latest_answers(answers, mode).select(F.col("review_id").alias("__answer_key"),
                                                F.col("rating").alias("__rating"), "error")
    low = F.col("route") == "low"
    joined = routed.join(ans, (F.col(key) == F.col("__answer_key")) & low, "left")
    final = F.when(low, F.col("__rating")).otherwise(F.col("ml_prediction")).cast("int")
    return joined.withColumn("final_prediction", final).drop("__answer_key", "__rating")


def cascade_with_model(predictions: DataFrame, input_col: str, loader: ModelLoader, mode: str,
                       threshold: float = THRESHOLD, batch_size: int = 32,
                       context_cols: list[str] | None = None) -> DataFrame:
    """Cascade whose second stage is a live model; only low rows are sent to it.

    Both branches read ``predictions``, so pass a materialised table (for
    example scored rows read back from storage).  A model is loaded only by workers that receive at least one low row, so
    with no low rows it is never loaded.  ``error`` keeps each failed call's
    message.
    """
    routed = route(predictions, threshold)
    high = routed.filter(F.col("route") == "high")
    low = routed.filter(F.col("route") == "low")
    rated = rate_with_model(low, input_col, loader, mode, context_cols=context_cols,
                            batch_size=batch_size)
    return merge_predictions(high, rated.drop("raw_output"))
