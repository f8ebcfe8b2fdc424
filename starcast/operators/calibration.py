"""Calibrated confidences: the share of predictions that are right at a given confidence.

The calibration of a group is the non-decreasing step function of confidence
that is closest to the hits (isotonic regression by pooling neighbours).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starcast.session import make_importable

#: Step widths of the search in a group's steps; enough for 2^30 of them.
_HALVES = [1 << i for i in reversed(range(30))]


def pool_neighbours(points: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Steps (start, hits, rows) with rising hit shares, from points in order of confidence.

    Shares are compared as whole numbers, so equal ones are always pooled.
    """
    steps: list[tuple[float, int, int]] = []
    for start, hits, rows in points:
        while steps and steps[-1][1] * rows >= hits * steps[-1][2]:
            start, before, n = steps.pop()
            hits, rows = hits + before, rows + n
        steps.append((start, hits, rows))
    return steps


def fit_calibration(rows: DataFrame, by: list[str]) -> DataFrame:
    """One row for each group ``by``: the starts of its steps and the share of hits on each.

    ``rows`` have a confidence and ``hit`` (0 or 1).  Equal confidences are counted
    together first.  Neighbours are then pooled within ranges of confidence, many to
    a group, and once more over what is left of the ranges: pooling in parts gives
    the same steps, and a part of n rows leaves at most about n^(2/3) of them.
    """
    make_importable(rows.sparkSession)
    keys = [*by, "confidence"]
    counted = rows.groupBy(*keys).agg(F.sum("hit").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("rows"))
    columns = ["confidence", "hits", "rows"]

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(by, dropna=False, sort=False):
                steps = pd.DataFrame(pool_neighbours(part[columns].itertuples(index=False, name=None)), columns=columns)
                yield steps.assign(**dict(zip(by, key)))[[*keys, "hits", "rows"]]

    def pool_group(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        steps = pool_neighbours(part.sort_values("confidence")[columns].itertuples(index=False, name=None))
        return pd.DataFrame([(*key, [s[0] for s in steps], [s[1] / s[2] for s in steps])], columns=[*by, "starts", "shares"])

    ranges = counted.repartitionByRange(*keys).sortWithinPartitions(*keys)
    shares = ArrayType(DoubleType())
    return ranges.mapInPandas(pool_range, counted.schema).groupBy(*by).applyInPandas(
        pool_group, rows.select(*by).schema.add("starts", shares).add("shares", shares))


def _steps_up_to(starts: Column, value: Column) -> Column:
    """How many of the ascending ``starts`` are at most ``value``, by binary search."""
    return F.aggregate(F.array(*map(F.lit, _HALVES)), F.lit(0),
                       lambda n, half: F.when(F.get(starts, n + half - 1) <= value, n + half).otherwise(n))


def calibrate(predictions: DataFrame, calibration: DataFrame, by: list[str]) -> DataFrame:
    """Add ``calibrated``: the share of the step that the row's confidence falls on.

    Confidences below all steps take the first one's share.  Rows without a
    confidence, or of a group without a calibration, get null.
    """
    joined = predictions.join(calibration.select(*by, "starts", "shares"), by, "left")
    step = F.greatest(_steps_up_to(F.col("starts"), F.col("confidence")) - 1, F.lit(0))
    return joined.withColumn("calibrated", F.when(F.col("confidence").isNotNull(), F.get("shares", step))).drop(
        "starts", "shares")
