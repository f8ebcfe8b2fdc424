"""Classification quality from (label, prediction) pairs.

Everything is derived from one aggregate, the confusion counts, which has at
most (groups x classes x classes) rows; the per-class arithmetic runs on that
small table.  A null prediction counts in every total and is never correct.
``by`` optionally names grouping columns (for example run and stage) so many
reports come out of the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                     by: list[str] | None = None) -> DataFrame:
    """Rows per (label, prediction) pair that occurs; a null prediction is its own group."""
    by = list(by or [])
    return pairs.groupBy(*by, F.col(label_col).alias("label"),
                         F.col(prediction_col).alias("prediction")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _ratio_or_zero(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                      by: list[str] | None = None) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 of every class.

    Classes are those occurring as a label or as a non-null prediction.
    """
    by = list(by or [])
    conf = confusion_counts(pairs, label_col, prediction_col, by)
    n, zero = F.col("n"), F.lit(0).cast("bigint")
    hit = F.when(F.col("label") == F.col("prediction"), n).otherwise(zero)
    as_label = F.struct(F.col("label").alias("class_label"), n.alias("support"), zero.alias("predicted"),
                        hit.alias("tp"))
    as_pred = F.struct(F.col("prediction").alias("class_label"), zero.alias("support"), n.alias("predicted"),
                       zero.alias("tp"))
    parts = F.when(F.col("prediction").isNull(), F.array(as_label)).otherwise(F.array(as_label, as_pred))
    per_class = conf.select(*by, F.explode(parts).alias("part")).select(*by, "part.*").groupBy(*by, "class_label").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("tp").cast("bigint").alias("tp"))
    out = per_class.select(
        *by, "class_label", "support", "predicted", "tp",
        _ratio_or_zero(F.col("tp"), F.col("predicted")).cast("double").alias("precision"),
        _ratio_or_zero(F.col("tp"), F.col("support")).cast("double").alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1.cast("double"))


def classification_report(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                          by: list[str] | None = None) -> DataFrame:
    """Per group: n, accuracy and support-weighted F1, precision and recall.

    Without ``by`` there is exactly one row, also for empty input.
    """
    by = list(by or [])
    pc = per_class_metrics(pairs, label_col, prediction_col, by).filter(F.col("support") > 0)
    agg = pc.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.sum(F.col("support") * F.col("f1")).alias("wf1"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"))
    n = F.col("n")
    out = agg.select(
        *by, F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("tp"), F.lit(0)).cast("bigint").alias("tp"),
        (F.col("tp") / n).cast("double").alias("accuracy"),
        (F.col("wf1") / n).cast("double").alias("weighted_f1"),
        (F.col("wp") / n).cast("double").alias("weighted_precision"),
        (F.col("wr") / n).cast("double").alias("weighted_recall"))
    return out


def per_class_accuracy(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """Per true label: total, correct and accuracy (per-class recall)."""
    by = list(by or [])
    return pairs.groupBy(*by, F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col(prediction_col) == F.col(label_col)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", (F.col("correct") / F.col("total")).cast("double"))


def stage_report(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                 by: list[str] | None = None) -> DataFrame:
    """Per-label rows plus one overall row (label null) per group.

    Columns: ``by``, label, total, correct, accuracy, weighted_f1,
    weighted_precision, weighted_recall; the weighted figures are set on the
    overall rows only.  All rows come from one evaluation of ``pairs``.
    """
    by = list(by or [])
    per_class = per_class_metrics(pairs, label_col, prediction_col, by).filter(F.col("support") > 0)
    rows = per_class.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("overall")).groupBy(
        *by, "overall", F.when(~F.col("overall"), F.col("class_label")).alias("label")).agg(
        F.sum("support").alias("total"), F.sum("tp").alias("correct"),
        *[F.sum(F.col("support") * F.col(c)).alias(c) for c in ("f1", "precision", "recall")])
    total = F.col("total")
    return rows.select(*by, "label", "total", "correct", (F.col("correct") / total).cast("double").alias("accuracy"),
                       *[F.when(F.col("overall"), F.col(c) / total).alias(f"weighted_{c}")
                         for c in ("f1", "precision", "recall")])
