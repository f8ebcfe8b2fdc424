"""Review CSV files: parsing uploaded bodies, validation, quarantine and export.

Each uploaded file is one row holding its whole body.  A Python worker splits a
body into records with the standard ``csv`` module (one bounded file per row,
so no file is ever split or gathered), and maps the fields to the ten review
columns through the file's own header.  Typing and validation are then plain
Spark expressions.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from starcast.session import limit_batches, make_importable

# Header of a review CSV file, in the upload format.
CSV_HEADER = ["Id", "ProductId", "UserId", "ProfileName", "HelpfulnessNumerator",
              "HelpfulnessDenominator", "Score", "Time", "Summary", "Text"]
# The same columns in snake case, as they appear in the review tables.
SNAKE_NAMES = ["id", "product_id", "user_id", "profile_name", "helpfulness_numerator",
               "helpfulness_denominator", "score", "time", "summary", "text"]
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
BOM = "﻿"

RECORD_SCHEMA = StructType(
    [StructField("upload_id", LongType()), StructField("record_no", IntegerType()),
     StructField("n_fields", IntegerType()), StructField("truncated", BooleanType())]
    + [StructField(f"raw_{n}", StringType()) for n in SNAKE_NAMES])
ARROW_RECORDS = pa.schema([("upload_id", pa.int64()), ("record_no", pa.int32()), ("n_fields", pa.int32()), ("truncated", pa.bool_()),
                           *[(f"raw_{n}", pa.string()) for n in SNAKE_NAMES]])
# Characters of CSV text whose records a worker holds before it hands them on.
HELD_CHARACTERS = 1_000_000


def unused_character(text: str) -> str:
    """A private-use character that the text doesn't hold."""
    return next(c for c in map(chr, range(0xE000, 0x10FFFF)) if c not in text)


def parse_lines(text: str) -> list[list[str | None]]:
    """The records of CSV text without a header.

    Quote and escape are both '"'; quoted fields may hold commas and line
    breaks; LF or CRLF ends a record; an unquoted empty field is None and a
    quoted empty field is ''.
    """
    csv.field_size_limit(sys.maxsize)
    lone_return = unused_character(text)  # stands for a carriage return that doesn't end a record
    text = re.sub(r"\r(?!\n)", lone_return, f"{text}\n")
    reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL, strict=False)
    return [[f and f.replace(lone_return, "\r") for f in r] for r in reader if r != []]


def split_records(body: str) -> tuple[list[str], list[list[str | None]], bool]:
    """Header names and records of one CSV body.

    A leading byte-order mark is dropped.  The last flag tells whether the last
    record was cut off inside quotes.
    """
    body = body.removeprefix(BOM)
    end = unused_character(body)  # a record of its own unless the body ends inside quotes
    rows = parse_lines(f"{body}\n{end}")
    truncated = rows[-1] != [end]
    if truncated:
        rows[-1][-1] = rows[-1][-1].removesuffix(f"\n{end}\n")
    else:
        rows.pop()
    if not rows:
        return [], [], False
    return [(h or "").strip().lower() for h in rows[0]], rows[1:], truncated


def field_positions(header: list[str]) -> dict[str, int | None]:
    """Where the review columns, by their snake-case names, stand in a file with this header."""
    return {snake: header.index(name.lower()) if name.lower() in header else None for name, snake in zip(CSV_HEADER, SNAKE_NAMES)}


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, f.type) for values, f in zip(zip(*rows), ARROW_RECORDS)], schema=ARROW_RECORDS)


def parse_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of ``upload_id`` and ``body`` rows.

    They are handed on whenever there are many, so a worker holds one body's records
    and a bounded number of others, however many files it reads.
    """
    rows, size = [], 0
    for batch in batches:
        for upload_id, body in zip(batch["upload_id"], batch["body"]):
            upload_id, body = upload_id.as_py(), body.as_py() or ""
            header, records, truncated = split_records(body)
            places = field_positions(header).values()
            for i, rec in enumerate(records, 1):
                rows.append((upload_id, i, len(rec), truncated and i == len(records),
                             *[rec[j] if j is not None and j < len(rec) else None for j in places]))
            size += len(body)
            if size >= HELD_CHARACTERS and rows:
                yield _record_batch(rows)
                rows, size = [], 0
    if rows:
        yield _record_batch(rows)


def parse_upload_records(uploads: DataFrame, id_col: str = "upload_id", body_col: str = "body") -> DataFrame:
    """One row per CSV record of every body, with raw string fields.

    Columns: upload_id, record_no (1-based), n_fields, truncated and
    ``raw_<column>`` for the ten review columns (null when the file lacks the
    column or the record is short).
    """
    make_importable(uploads.sparkSession)
    limit_batches(uploads.sparkSession)
    src = uploads.select(F.col(id_col).cast("bigint").alias("upload_id"), F.col(body_col).alias("body"))
    return src.mapInArrow(parse_bodies, RECORD_SCHEMA)


def integer_or_null(c: Column, to: str = "bigint") -> Column:
    """The field as an integer when it is one (sign and digits only), else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(to))


def scan_records(records: DataFrame) -> DataFrame:
    """Typed csv_scan rows: Id, helpfulness and Time as bigint, the rest strings.

    A record cut off inside quotes is dropped.
    """
    typed = {"id", "helpfulness_numerator", "helpfulness_denominator", "time"}
    cols = [integer_or_null(F.col(f"raw_{n}")).alias(n) if n in typed else F.col(f"raw_{n}").alias(n)
            for n in SNAKE_NAMES]
    return records.filter(~F.col("truncated")).select("upload_id", "record_no", *cols)


def _not_integer(c: Column) -> Column:
    return c.isNull() | integer_or_null(c).isNull()


def quarantine_reason() -> Column:
    """Why a parsed record is rejected, or null when it is valid."""
    num, den = F.col("raw_helpfulness_numerator"), F.col("raw_helpfulness_denominator")
    return (F.when(F.col("truncated"), F.lit("truncated"))
            .when(F.col("n_fields") != len(SNAKE_NAMES), F.lit("field_count"))
            .when(_not_integer(F.col("raw_id")), F.lit("bad_id"))
            .when(_not_integer(F.col("raw_time")), F.lit("bad_time"))
            .when(num.isNotNull() & integer_or_null(num, "int").isNull(), F.lit("bad_helpfulness"))
            .when(den.isNotNull() & integer_or_null(den, "int").isNull(), F.lit("bad_helpfulness")))


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid review rows, quarantine rows with a reason) of parsed records."""
    checked = records.withColumn("reason", quarantine_reason())
    valid = checked.filter(F.col("reason").isNull()).select(
        "upload_id", "record_no",
        integer_or_null(F.col("raw_id")).alias("review_id"),
        F.col("raw_product_id").alias("product_id"), F.col("raw_user_id").alias("user_id"),
        F.col("raw_profile_name").alias("profile_name"),
        integer_or_null(F.col("raw_helpfulness_numerator"), "int").alias("helpfulness_numerator"),
        integer_or_null(F.col("raw_helpfulness_denominator"), "int").alias("helpfulness_denominator"),
        F.col("raw_score").alias("score"), integer_or_null(F.col("raw_time")).alias("time"),
        F.col("raw_summary").alias("summary"), F.col("raw_text").alias("text"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "upload_id", "record_no", "reason", "n_fields")
    return valid, quarantine


def file_report(uploads: DataFrame, valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per upload: record counts and what was odd about the file.

    Re-uploads are found by (file name, SHA-256 of the body), so only the
    64-character digest, not the body, is shuffled for grouping and joining.
    """
    body = F.col("body")
    first_line = F.substring_index(body, "\n", 1)
    files = uploads.select(
        "upload_id", "file_name", F.sha2(body, 256).alias("digest"),
        body.startswith(BOM).alias("bom"),
        (first_line.endswith("\r") & body.contains("\n")).alias("crlf"))
    first_copy = files.groupBy("file_name", "digest").agg(F.min("upload_id").alias("first_id"))
    counts_v = valid.groupBy("upload_id").agg(F.count(F.lit(1)).alias("valid"))
    counts_q = quarantine.groupBy("upload_id").agg(F.count(F.lit(1)).alias("quarantined"),
                                                   F.max(F.col("reason") == "truncated").alias("truncated"))
    rep = (files.join(first_copy, ["file_name", "digest"], "left")
           .join(counts_v, "upload_id", "left").join(counts_q, "upload_id", "left"))
    v = F.coalesce(F.col("valid"), F.lit(0)).cast("bigint")
    q = F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint")
    return rep.select(
        "upload_id", "file_name", (v + q).alias("records"), v.alias("valid"), q.alias("quarantined"),
        "bom", "crlf", F.coalesce("truncated", F.lit(False)).alias("truncated"),
        F.when(F.col("first_id") < F.col("upload_id"), F.col("first_id")).alias("repeat_of"))


def write_reviews_csv(reviews: DataFrame, path: str, max_records_per_file: int = 10_000) -> None:
    """Write reviews as CSV files in the upload format.

    Fields with a comma, quote, line break or outer space are quoted with
    quotes doubled; null is an empty field and '' a quoted empty field; outer
    white space is kept.  Files are capped at ``max_records_per_file`` records
    so that each one can be read back whole.
    """
    out = reviews.select(*[F.col(s).cast("string").alias(h) for s, h in
                           zip(["review_id"] + SNAKE_NAMES[1:], CSV_HEADER)])
    (out.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", max_records_per_file)
     .csv(path))


# Spark's reader reports an unquoted empty field as its null value; a marker
# that never occurs in text keeps a quoted empty field as ''.
NULL_MARKER = "\u0000"
# Declared schema of review CSV files, in header order.
CSV_SCHEMA = ("Id bigint, ProductId string, UserId string, ProfileName string, "
              "HelpfulnessNumerator bigint, HelpfulnessDenominator bigint, Score string, Time bigint, "
              "Summary string, Text string")


def read_reviews_csv(spark, path: str, schema: str | None = CSV_SCHEMA) -> DataFrame:
    """Review CSV files on disk through Spark's own reader.

    Header line, quote and escape '"', quoted fields spanning lines, outer
    spaces kept, an unquoted empty field null and a quoted one ''.  Columns
    are taken by position in ``schema`` (no inference pass); give
    ``schema=None`` to infer types from the data instead.  Multi-line records
    make each file a single split, so write many moderate files rather than
    one large one.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", NULL_MARKER).option("emptyValue", "")
              .option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_folder(spark, path: str, upload_id_pattern: str | None = None) -> DataFrame:
    """Every CSV file of a folder, parsed as an upload body (one file per row).

    A file's upload_id is the first group of ``upload_id_pattern`` in its path,
    or without a pattern a hash of the path.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    upload_id = F.xxhash64("file_name") if upload_id_pattern is None else \
        F.regexp_extract("file_name", upload_id_pattern, 1).cast("bigint")
    keyed = files.withColumn("upload_id", upload_id)
    return parse_upload_records(keyed)
