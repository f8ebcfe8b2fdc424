"""Jobs for review text preparation and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.stemming import stem_tokens
from starcast.functions.text import (build_prompt, combine_text_columns, lowercase,
                                     remove_stop_words, tokenize, trim_spaces)
from starcast.operators import text_prep
from starcast.plans.reviews import clean_reviews_frame, feed
from starcast.session import new_job_dir
from starcast.sources.tables import write_table


def distinct_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with exact repeats removed (copies share review_id and loaded_at)."""
    return feed(spark, tables_dir).dropDuplicates(["review_id", "loaded_at"])


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text without outer spaces, per distinct delivery."""
    d = distinct_deliveries(spark, tables_dir)
    return d.select("review_id", "loaded_at", trim_spaces("text").alias("text"))


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased review text, per distinct delivery."""
    d = distinct_deliveries(spark, tables_dir)
    return d.select("review_id", "loaded_at", lowercase("text").alias("text"))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens and their count, per distinct delivery."""
    d = distinct_deliveries(spark, tables_dir).select("review_id", "loaded_at",
                                                       tokenize("text").alias("tokens"))
    return d.withColumn("n_tokens", F.size("tokens").cast("int"))


def remove_stop_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without stop words, per distinct delivery."""
    d = distinct_deliveries(spark, tables_dir)
    return d.select("review_id", "loaded_at", remove_stop_words(tokenize("text")).alias("clean_tokens"))


def stem_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of the cleaned tokens, per distinct delivery."""
    d = distinct_deliveries(spark, tables_dir).select(
        "review_id", "loaded_at", remove_stop_words(tokenize("text")).alias("clean_tokens"))
    return stem_tokens(d, "clean_tokens", "stems").select("review_id", "loaded_at", "stems")


def min_token_filter_job(spark: SparkSession, tables_dir: str, min_tokens: int = 20) -> DataFrame:
    """Distinct deliveries with at least ``min_tokens`` tokens."""
    d = distinct_deliveries(spark, tables_dir).select(
        "review_id", "loaded_at", "score", "text", F.size(tokenize("text")).cast("int").alias("n_tokens"))
    return d.filter(F.col("n_tokens") >= min_tokens)


def combine_text_columns_job(spark: SparkSession, tables_dir: str,
                             columns: tuple[str, ...] = ("summary", "text")) -> DataFrame:
    """Summary and text joined under their names, the second model's input."""
    d = distinct_deliveries(spark, tables_dir)
    if len(columns) == 1:
        return d.select("review_id", "loaded_at", F.col(columns[0]).alias("text_col"))
    return d.select("review_id", "loaded_at", combine_text_columns(list(columns)).alias("combined"))


def preprocess_reviews_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_reviews, then the text preparation with the 20-token filter."""
    return text_prep.preprocess(clean_reviews_frame(spark, tables_dir)).select(
        "review_id", "score", "text", "tokens", "clean_tokens", "stems")


def preprocess_reviews(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The preprocessed review table or only some of its columns, written under the shared storage root."""
    rows = preprocess_reviews_frame(spark, tables_dir)
    return write_table(rows.select(*columns) if columns else rows, new_job_dir(spark, "preprocess_reviews"))


def select_training_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, label, text and stems of the preprocessed reviews."""
    return preprocess_reviews_frame(spark, tables_dir).select("review_id", "score", "text", "stems")


def build_prompt_job(spark: SparkSession, tables_dir: str, max_chars: int = 2000) -> DataFrame:
    """The generator prompt of every preprocessed review."""
    pre = preprocess_reviews_frame(spark, tables_dir)
    return pre.select("review_id", build_prompt("text", max_chars).alias("prompt"))


def token_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per star label, to choose the minimum-length filter."""
    return text_prep.token_length_stats(clean_reviews_frame(spark, tables_dir))


def approx_token_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate token-count percentiles per star label."""
    return text_prep.token_length_quantiles(clean_reviews_frame(spark, tables_dir))


def top_terms_per_label(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The stems found in most reviews of each star label."""
    return text_prep.top_terms_per_label(preprocess_reviews(spark, tables_dir, ["score", "stems"]), k)

