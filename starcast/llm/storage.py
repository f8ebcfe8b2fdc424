"""Shared storage for intermediate tables and model files."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.session import limit_batches, make_importable, new_job_dir

#: Most rows of a table of ids or hashes that is sent to every executor (about 20 MB).
BROADCAST_ROWS = 1_000_000


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder in the shared storage; from now on Python workers can import this package and get small batches."""
    make_importable(spark)
    limit_batches(spark)
    return new_job_dir(spark, name)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that later stages restart from files, not from its sources."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame) -> DataFrame:
    """Mark a stored narrow table for broadcast if it is small; otherwise Spark shuffles the join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def row_key():
    """Tells rows of documents apart where doc_ids repeat or are missing; equal for equal rows."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def text_sample(labelled: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` different texts with their labels, evenly over the labels, the same in every run.

    The texts with the smallest hashes are taken.  Hashes are only counted by their
    magnitude, in steps of about one per cent, so no label's texts are ever ranked in
    one task, and texts outside the sample are never moved.  A label whose texts
    don't all fit can get up to a step less than its part.
    """
    step = F.floor(64 * F.log2(F.shiftrightunsigned("hash", 1) + F.lit(1.0)))
    hashed = labelled.select("text", label, F.xxhash64("text").alias("hash")).withColumn("step", step)
    # At most 4,033 rows a label from here on.
    counts = hashed.select(label, "hash", "step").distinct().groupBy(label, "step").agg(F.count(F.lit(1)).alias("n"))
    up_to = counts.withColumn("up_to", F.sum("n").over(Window.partitionBy(label).orderBy("step")))
    taken = up_to.withColumn("all", F.sum("n").over(Window.orderBy("up_to", label).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).filter(F.col("all") <= size)
    limits = taken.groupBy(label).agg(F.max("step").alias("limit"))  # a row for each label in the sample
    return (hashed.join(F.broadcast(limits), label).filter("step <= limit")
            .groupBy(label, "hash").agg(F.min("text").alias("text")).select("text", label))


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_file(folder: str, data: list[bytes]) -> str:
    """Write the pieces of ``data`` as a new file of the shared ``folder``; returns its URI.

    Every attempt of a task writes a file of its own, so a lost or repeated
    task never leaves a half-written file under a name that is read later.
    """
    system, base = _open_folder(folder)
    system.create_dir(base, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{base}/{name}") as out:
        for part in data:
            out.write(part)
    return f"{folder}/{name}"


def open_file(uri: str):
    """A readable stream over a file that ``write_file`` made."""
    folder, _, name = uri.rpartition("/")
    system, base = _open_folder(folder)
    return system.open_input_stream(f"{base}/{name}")


def map_file(uri: str) -> np.ndarray:
    """The file's bytes, memory-mapped.

    A file in remote storage is first copied to an unnamed local file, whose
    space is free again as soon as the worker lets go of it.
    """
    folder, _, name = uri.rpartition("/")
    system, base = _open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{base}/{name}", dtype=np.uint8, mode="r")
    with tempfile.TemporaryFile() as local, system.open_input_stream(f"{base}/{name}") as source:
        while part := source.read(1 << 24):
            local.write(part)
        local.flush()
        return np.memmap(os.fdopen(os.dup(local.fileno()), "rb"), dtype=np.uint8, mode="r")
