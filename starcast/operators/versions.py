"""Keeping the current version of each review from repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, unchanged.

    A hash aggregate of ``max_by`` over a struct, so a key's rows are reduced
    map-side before the shuffle and no key's rows are ever held together.
    """
    cols = df.columns
    order_key = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def current_versions(deliveries: DataFrame, key: str = "review_id",
                     loaded: str = "loaded_at") -> DataFrame:
    """Current version of every review, with its delivery count and first arrival.

    A delivery is a distinct ``(key, loaded)``; exact repeats count once.  Two
    hash aggregates, each combined map-side before its shuffle: exact copies
    collapse to one row per partition, then each key's deliveries reduce to
    the latest.  A review (or a group of copies) holding a large share of the
    rows therefore never lands whole in one task.  The result does not depend
    on the order or batching of the deliveries, and feeding the same
    deliveries again changes nothing.
    """
    cols = deliveries.columns
    distinct = deliveries.dropDuplicates([key, loaded])
    agg = distinct.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(loaded)).alias("r"),
        F.count(F.lit(1)).alias("versions"),
        F.min(loaded).alias("first_loaded_at"),
    )
    return agg.select(*[F.col(f"r.{c}").alias(c) for c in cols],
                      F.col("versions").cast("bigint"), F.col("first_loaded_at"))


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge ``incoming`` rows into a keyed table: per key the greatest ``order`` wins.

    Idempotent and order-independent, so replaying a batch changes nothing.
    """
    both = current.unionByName(incoming)
    return latest_per_key(both, key, order)
