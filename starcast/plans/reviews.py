"""Jobs over the review feed: current versions, cleaning and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.scores import cast_score
from starcast.operators import cleaning, reports
from starcast.operators.versions import current_versions, latest_per_key
from starcast.session import lasting_dir, new_job_dir
from starcast.sources.tables import REVIEW_FEED, merge_new_rows, read_table, write_table

# Columns the rating classifier does not use.
UNUSED_COLUMNS = [
    "product_id", "user_id", "profile_name", "helpfulness_numerator",
    "helpfulness_denominator", "time", "summary", "variant", "loaded_at",
]


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review feed: one row per delivery, repeats and corrections included."""
    return read_table(spark, tables_dir, REVIEW_FEED)


def current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every review, from the lasting table of deliveries."""
    return current_versions(stored_deliveries(spark, tables_dir))


def stored_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the lasting table of deliveries and return the table.

    It keeps every delivery once, so that the number of a review's versions stays
    right whatever is merged again; a run that brings nothing new changes nothing.
    """
    return merge_new_rows(feed(spark, tables_dir), lasting_dir(spark, "deliveries", tables_dir),
                          ["review_id", "loaded_at"])


def current_reviews_view(spark: SparkSession, tables_dir: str,
                         columns: list[str] | None = None) -> DataFrame:
    """Current version of every review, lazily (for jobs that only read it).

    ``columns`` narrows the feed before versioning, so the scan reads only
    what the caller needs (picking the latest delivery does not depend on the
    other columns).
    """
    rows = feed(spark, tables_dir)
    if columns is not None:
        keep = ["review_id", "loaded_at"] + [c for c in columns if c not in ("review_id", "loaded_at")]
        rows = rows.select(*keep)
    return latest_per_key(rows, "review_id", ["loaded_at"])


def cast_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with its raw score text cast to an integer in place."""
    return feed(spark, tables_dir).withColumn("score", cast_score("score"))


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without the columns the classifier does not use.

    The list also names a column the feed lacks (``helpful_votes``, from an
    older feed layout): unknown names are ignored, so one list serves both.
    """
    return cleaning.drop_columns(feed(spark, tables_dir), UNUSED_COLUMNS + ["helpful_votes"])


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and ratio of every feed column, to decide the null policy."""
    return cleaning.null_profile(feed(spark, tables_dir))


def drop_sparse_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without columns that are more than 70% null."""
    return cleaning.drop_sparse_columns(feed(spark, tables_dir))


def drop_null_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without sparse columns and without rows holding a null."""
    return cleaning.drop_null_rows(cleaning.drop_sparse_columns(feed(spark, tables_dir)))


def dedup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with exact repeats of a delivery collapsed."""
    return cleaning.dedup_rows(feed(spark, tables_dir))


def preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first deliveries by review and arrival, for a quick look at the feed."""
    rows = feed(spark, tables_dir).select("review_id", "loaded_at", "score", "text")
    return cleaning.preview(rows, ["review_id", "loaded_at"], n)


def clean_reviews_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard cleaning: key, integer score and raw text; null policy; dedup.

    The null policy is measured once on the narrowed input.  Rows equal in
    (score, text) collapse to the one with the smallest review_id.
    """
    rows = feed(spark, tables_dir).select("review_id", cast_score("score").alias("score"), "text")
    kept = cleaning.apply_null_policy(rows)
    keys = [c for c in ("score", "text") if c in kept.columns]
    return cleaning.dedup_keep_smallest(kept, keys, "review_id")


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned review table, written under the shared storage root."""
    return write_table(clean_reviews_frame(spark, tables_dir), new_job_dir(spark, "clean_reviews"))


def helpfulness_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews whose helpfulness votes are missing or impossible."""
    cur = current_reviews_view(spark, tables_dir, ["helpfulness_numerator", "helpfulness_denominator"])
    return reports.helpfulness_problems(cur)


def duplicate_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts one user posted under several products (copies that inflate training data)."""
    cur = current_reviews_view(spark, tables_dir, ["user_id", "product_id", "score", "text"])
    return reports.duplicate_text_groups(cur)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late deliveries arrive after the review day, per review month."""
    deliveries = feed(spark, tables_dir).select("review_id", "loaded_at", "time").dropDuplicates(
        ["review_id", "loaded_at"])
    return reports.late_arrivals_by_month(deliveries)


def label_distribution_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star label mix of current reviews per month, to watch the skew to five stars."""
    cur = current_reviews_view(spark, tables_dir, ["time", "score"])
    return reports.label_distribution_by_month(cur)


def product_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star label profile of each product."""
    cur = current_reviews_view(spark, tables_dir, ["product_id", "score"])
    return reports.product_label_counts(cur)


def approx_distinct_reviewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and approximate distinct reviewers per product."""
    return reports.approx_reviewers_per_product(feed(spark, tables_dir))


def top_reviewers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The users with most current reviews."""
    cur = current_reviews_view(spark, tables_dir, ["user_id", "product_id"])
    return reports.top_reviewers(cur, k)

