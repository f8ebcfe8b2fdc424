"""Jobs over uploaded review CSV files: scan, ingest with quarantine, merge, export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.versions import latest_per_key
from starcast.plans.reviews import current_reviews_view, stored_deliveries
from starcast.session import lasting_dir, new_job_dir
from starcast.sources import csv_uploads
from starcast.sources.tables import REVIEW_UPLOADS, merge_new_rows, read_table, write_table

FEED_COLUMNS = ["review_id", "product_id", "user_id", "profile_name", "helpfulness_numerator",
                "helpfulness_denominator", "score", "time", "summary", "text", "variant", "loaded_at"]


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV files, one row per file with its whole body."""
    return read_table(spark, tables_dir, REVIEW_UPLOADS)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every uploaded file, in typed columns."""
    records = csv_uploads.parse_upload_records(uploads(spark, tables_dir))
    return csv_uploads.scan_records(records)


@dataclass
class Ingested:
    valid: DataFrame
    quarantine: DataFrame


def ingest(spark: SparkSession, tables_dir: str) -> Ingested:
    """Parse every upload, write valid records and the quarantine as tables."""
    job_dir = new_job_dir(spark, "ingest_review_uploads")
    records = write_table(csv_uploads.parse_upload_records(uploads(spark, tables_dir)),
                          f"{job_dir}/records")
    valid, quarantine = csv_uploads.validate_records(records)
    return Ingested(write_table(valid, f"{job_dir}/reviews"),
                    write_table(quarantine, f"{job_dir}/quarantine"))


def ingest_review_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid upload records, written as a review table beside the quarantine."""
    return ingest(spark, tables_dir).valid


def upload_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: records parsed and rejected, and what was odd about it."""
    done = ingest(spark, tables_dir)
    return csv_uploads.file_report(uploads(spark, tables_dir), done.valid, done.quarantine)


def merge_upload_records(table: DataFrame, valid: DataFrame, upload_times: DataFrame) -> DataFrame:
    """Upsert valid upload records into the review table; the newer delivery wins.

    ``table`` is either current reviews (feed rows) or an earlier result of
    this merge (with ``origin`` and ``upload_id``).  An upload record is a
    delivery stamped with its file's upload time.  On equal times a feed row
    wins, then the larger upload_id, then the larger record_no; a stored
    upload row already is the winner of its upload, so merging the same
    uploads again changes nothing.
    """
    if "origin" in table.columns:
        origin, upload_id = F.col("origin"), F.col("upload_id").cast("bigint")
    else:
        origin, upload_id = F.lit("feed"), F.lit(None).cast("bigint")
    stored = table.select(*FEED_COLUMNS, origin.alias("origin"), upload_id.alias("upload_id")) \
        .withColumn("__feed_first", F.when(F.col("origin") == "feed", 1).otherwise(0)) \
        .withColumn("__record_no", F.when(F.col("origin") == "upload", F.lit(2**31 - 1)).cast("int"))
    up = valid.join(upload_times, "upload_id").select(
        "review_id", "product_id", "user_id", "profile_name", "helpfulness_numerator",
        "helpfulness_denominator", "score", "time", "summary", "text",
        F.lit(None).cast("string").alias("variant"), F.col("uploaded_at").alias("loaded_at"),
        F.lit("upload").alias("origin"), "upload_id", F.lit(0).alias("__feed_first"),
        F.col("record_no").alias("__record_no"))
    merged = latest_per_key(stored.unionByName(up), "review_id",
                            ["loaded_at", "__feed_first", "upload_id", "__record_no"])
    return merged.drop("__feed_first", "__record_no")


def merge_uploads_into_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with upload records merged in.

    Feed deliveries and valid upload records each have a lasting table, to which a
    run adds only what is new; the newest of both is a review's current row.
    """
    records = merge_new_rows(ingest(spark, tables_dir).valid, lasting_dir(spark, "upload_records", tables_dir),
                             ["upload_id", "record_no"])
    times = uploads(spark, tables_dir).select("upload_id", "uploaded_at")
    current = latest_per_key(stored_deliveries(spark, tables_dir), "review_id", ["loaded_at"])
    return merge_upload_records(current, records, times)


def export_reviews_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current reviews as CSV files, then read them back as uploads are read."""
    path = new_job_dir(spark, "export_reviews_csv")
    csv_uploads.write_reviews_csv(current_reviews_view(spark, tables_dir), path)
    back = csv_uploads.scan_records(csv_uploads.read_csv_folder(spark, path))
    return back.select(F.col("id").alias("review_id"), "score", "summary", "text")
