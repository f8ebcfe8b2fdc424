"""Conversations as ordered rows, without bringing a conversation into one task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starcast.llm.storage import job_dir, stored


def ordered_turns(turns: DataFrame, folder: str) -> DataFrame:
    """The turns with ``row``, a number that grows with (conv_id, turn, role, text); null turns come first.

    The rows are dealt out by ranges of conversations and turns, so a long
    conversation spreads over many tasks.  The result is stored, which fixes the numbers.
    """
    rows = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text")
            .repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/turns")


def turn_places(turns: DataFrame, folder: str) -> DataFrame:
    """(conv_id, row, place) of ordered turns; places in a conversation count from 1.

    The upper bits of ``row`` name the task that wrote it.  A conversation's rows in
    one task are on end, so a row for each of these runs is enough to count the turns before it.
    """
    narrow = turns.select("conv_id", "row", F.shiftright("row", 33).alias("part"))
    runs = narrow.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).drop("size")
    placed = narrow.join(runs, ["conv_id", "part"]).select(
        "conv_id", "row", (F.col("row") - F.col("first") + F.col("before") + 1).alias("place"))
    return stored(placed, f"{folder}/places")


def joined_digests(parts: DataFrame, keys: list[str], order: str, text: str, between: str) -> DataFrame:
    """The SHA-256 of each group's texts, in order and with ``between`` between them, as lower-case hex.

    A digest can only be made in order, so one task reads a group's rows, but
    it reads them one after another and never holds a group.
    """
    job_dir(parts.sparkSession, "digests")
    fields = [parts.schema[k] for k in keys]
    schema = StructType([*fields, StructField("sha256", StringType())])
    rows = parts.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, group, done = None, None, []
        for batch in batches:
            for *key, part in zip(*[c.to_pylist() for c in batch.columns]):
                if digest is None or key != group:
                    if digest is not None:
                        done.append((*group, digest.hexdigest()))
                    digest, group = hashlib.sha256(part.encode()), key
                else:
                    digest.update((between + part).encode())
            if done:
                yield made(done, batch.schema)
                done = []
        if digest is not None:
            yield made([(*group, digest.hexdigest())], batch.schema)

    def made(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        kinds = [*[schema.field(k).type for k in keys], pa.string()]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names=[*keys, "sha256"])

    return rows.mapInArrow(run, schema)
