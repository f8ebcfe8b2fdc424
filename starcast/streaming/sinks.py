"""Micro-batch sinks that are safe to replay after a failure.

Every micro-batch has a folder of its own.  A replayed batch replaces its own
folder and touches no other, so stopping at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.versions import latest_per_key
from starcast.sources.tables import read_if_there

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batches written with :func:`write_batch`, without the batch column.

    With a ``schema``, a folder that doesn't exist yet reads as an empty table.
    """
    rows = spark.read.parquet(path) if schema is None else read_if_there(spark, path, schema)
    return rows.drop(BATCH_COLUMN)


def write_latest(batch: DataFrame, batch_id: int, path: str, key: list[str], order: list[str]) -> None:
    """Add a micro-batch to a keyed table: per key the greatest ``order`` wins.

    Only the batch itself is reduced and written; stored rows are neither read
    nor rewritten.  :func:`read_latest` picks each key's winner.
    """
    write_batch(latest_per_key(batch, key, order), batch_id, path)


def read_latest(spark: SparkSession, path: str, key: list[str], order: list[str]) -> DataFrame:
    """The keyed table that :func:`write_latest` has written so far, one row per key."""
    return latest_per_key(read_batches(spark, path), key, order)


def compact(spark: SparkSession, path: str, new_path: str, key: list[str], order: list[str]) -> None:
    """Write a keyed table to ``new_path`` without the rows that newer ones replace.

    Run it while the stream is stopped, then start the stream again with its old
    checkpoint and the new path.
    """
    write_batch(read_latest(spark, path, key, order), -1, new_path)
