"""Repeatable split and class rebalancing.

Every random decision is a hash of (seed, salt, row key), so a row's fate does
not depend on partitioning, row order, reruns or the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(id_col: str, salt: str) -> Column:
    """A uniform value in [0, 1): the first 32 bits of md5(salt || key)."""
    digest = F.md5(F.concat(F.lit(salt), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def split_column(id_col: str = "review_id", ratio: float = 0.8, seed: int = 42) -> Column:
    """'train' with probability ``ratio``, else 'test'."""
    return F.when(unit_hash(id_col, f"{seed}:") < ratio, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, id_col: str = "review_id", ratio: float = 0.8,
                     seed: int = 42, method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete train and test sets.

    ``method="hash"`` (default) decides each row by a hash of (seed, key), so
    the split is stable under any partitioning, row order or retry.
    ``method="random"`` is Spark's seeded ``randomSplit``, whose assignment
    depends on the partition layout of the input.
    """
    if method == "random":
        train, test = df.randomSplit([ratio, 1.0 - ratio], seed)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    u = unit_hash(id_col, f"{seed}:")
    return df.filter(u < ratio), df.filter(u >= ratio)


def class_counts(df: DataFrame, label_col: str = "score") -> DataFrame:
    """Rows per label: columns ``label``, ``reviews``."""
    return df.groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"))


def imbalance_ratio(counts: DataFrame) -> DataFrame:
    """Per label: keep fraction (smallest / own count) and the largest-over-smallest ratio.

    Runs on the class-count table, one row per class.
    """
    everything = Window.partitionBy()
    smallest = F.min("reviews").over(everything)
    largest = F.max("reviews").over(everything)
    return counts.select(
        "label", "reviews",
        (smallest / F.col("reviews")).cast("double").alias("keep_fraction"),
        (largest / smallest).cast("double").alias("ratio"),
    )


def undersample(df: DataFrame, label_col: str = "score", id_col: str = "review_id",
                threshold: float = 20.0, seed: int = 42, method: str = "hash") -> DataFrame:
    """Thin large classes when largest / smallest class reaches ``threshold``.

    Each row of class c is kept with probability min / n_c, decided by a hash
    salted differently from the split.  The class counts come to the driver (a
    classifier holds a row of weights per class there anyway), so the rows are
    filtered in place with no shuffle.  Rows without a label don't count as a
    class and go when classes are thinned.  ``method="random"`` uses Spark's
    seeded ``sampleBy`` instead (its choice depends on the partition layout).
    """
    if method not in ("hash", "random"):
        raise ValueError(f"unknown sampling method {method!r}")
    labelled = df.filter(F.col(label_col).isNotNull())
    counts = {r["label"]: r["reviews"] for r in class_counts(labelled, label_col).collect()}
    if not counts or max(counts.values()) / min(counts.values()) < threshold:
        return df
    fractions = {label: min(counts.values()) / n for label, n in counts.items()}
    if method == "random":
        return df.sampleBy(label_col, fractions, seed)
    pairs = [F.lit(x) for pair in fractions.items() for x in pair]
    return df.filter(unit_hash(id_col, f"{seed}:undersample:")
                     < F.element_at(F.create_map(*pairs), F.col(label_col)))


def split_leakage(rows: DataFrame, split_col: str = "split", text_col: str = "text",
                  id_col: str = "review_id", label_col: str = "score") -> DataFrame:
    """Test rows whose text also occurs among the train rows.

    Train rows are first reduced to one row per text (a hash aggregate, so a
    text copied many times is combined map-side), then joined to the test
    rows on the text.  Columns: the test row's id and label, the smallest
    train id with that text, its label, and how many train rows share it.
    """
    train = rows.filter(F.col(split_col) == "train").groupBy(text_col).agg(
        F.min(id_col).alias("train_review_id"),
        F.min_by(F.col(label_col), F.col(id_col)).alias("train_score"),
        F.count(F.lit(1)).cast("bigint").alias("train_rows"))
    test = rows.filter(F.col(split_col) == "test").select(id_col, label_col, text_col)
    return test.join(train, text_col).select(id_col, label_col, "train_review_id", "train_score",
                                             "train_rows")
