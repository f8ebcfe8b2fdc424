"""Data-quality and distribution reports over current reviews and deliveries.

All are hash aggregates with map-side partial aggregation, so a product or
user holding a large share of the rows costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.scores import star_label

MICROS_PER_DAY = 86_400 * 1_000_000
SECONDS_PER_DAY = 86_400


def review_day(time_col: str = "time") -> Column:
    """UTC calendar day of a Unix-seconds timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.col(time_col) / SECONDS_PER_DAY).cast("int"))


def review_month(time_col: str = "time") -> Column:
    """First day of the UTC calendar month of a Unix-seconds timestamp."""
    return F.trunc(review_day(time_col), "month")


def lag_micros(loaded: str = "loaded_at", time_col: str = "time") -> Column:
    """Microseconds from the review instant to the delivery."""
    return F.unix_micros(F.col(loaded)) - F.col(time_col) * 1_000_000


def helpfulness_problems(cur: DataFrame) -> DataFrame:
    """Reviews whose helpfulness votes are missing or impossible, one row per reason."""
    num, den = F.col("helpfulness_numerator"), F.col("helpfulness_denominator")
    reasons = F.array_compact(F.array(
        F.when(num.isNull() | den.isNull(), F.lit("missing")),
        F.when((num < 0) | (den < 0), F.lit("negative")),
        F.when(num > den, F.lit("numerator_above_denominator")),
    ))
    return cur.select("review_id", F.explode(reasons).alias("reason"),
                      "helpfulness_numerator", "helpfulness_denominator")


def duplicate_text_groups(cur: DataFrame) -> DataFrame:
    """Texts one user posted under two or more products."""
    groups = cur.filter(F.col("text").isNotNull()).groupBy("user_id", "text").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.min("review_id").alias("first_review_id"),
        F.count_distinct("score").alias("scores"),
    )
    return groups.filter(F.col("products") >= 2).select(
        "user_id", "text", F.col("reviews").cast("bigint"), F.col("products").cast("bigint"),
        "first_review_id", F.col("scores").cast("bigint"))


def late_arrivals_by_month(deliveries: DataFrame, late_days: int = 30) -> DataFrame:
    """Per review month: deliveries, late ones (lag above ``late_days``) and the worst lag."""
    lag = lag_micros()
    agg = deliveries.groupBy(review_month().alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(lag > late_days * MICROS_PER_DAY).alias("late"),
        F.max(lag).alias("max_lag"),
    )
    return agg.select(
        "month", F.col("deliveries").cast("bigint"), F.col("late").cast("bigint"),
        (F.col("late") / F.col("deliveries")).alias("late_share"),
        (F.col("max_lag") / F.lit(float(MICROS_PER_DAY))).alias("max_lag_days"),
    )


def label_distribution_by_month(cur: DataFrame) -> DataFrame:
    """Star label counts per review month and their share of the month."""
    counts = cur.groupBy(review_month().alias("month"), star_label("score").alias("label")).agg(
        F.count(F.lit(1)).alias("reviews"))
    month_total = F.sum("reviews").over(Window.partitionBy("month"))
    return counts.select("month", "label", F.col("reviews").cast("bigint"),
                         (F.col("reviews") / month_total).alias("share"))


def product_label_counts(cur: DataFrame) -> DataFrame:
    """Star label profile of each product."""
    label = star_label("score")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("reviews")]
    aggs += [F.count_if(label == k).cast("bigint").alias(f"n{k}") for k in range(1, 6)]
    aggs += [F.count_if(label.isNull()).cast("bigint").alias("invalid"),
             F.avg(label).alias("mean_label")]
    return cur.groupBy("product_id").agg(*aggs)


def approx_reviewers_per_product(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Deliveries and approximate distinct reviewers (HyperLogLog++) per product.

    The sketch merges map-side, so a hot product is summarised on every
    partition before the shuffle.  The estimate is capped by the exact count.
    """
    agg = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("user_id", rsd).alias("reviewers"),
    )
    return agg.select("product_id", F.col("deliveries").cast("bigint"),
                      F.least(F.col("reviewers"), F.col("deliveries")).cast("bigint").alias("reviewers"))


def top_reviewers(cur: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most reviews; ties to the smaller user_id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of at
    most ``k`` rows per partition, never a global sort.
    """
    per_user = cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("product_id").alias("products"))
    top = per_user.orderBy(F.col("reviews").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("reviews").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id",
                      F.col("reviews").cast("bigint"), F.col("products").cast("bigint"))
