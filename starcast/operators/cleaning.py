"""Column and row cleaning: drops, null policy, dedup and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scores import cast_score


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named columns, matched case-insensitively; unknown names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def cast_column(df: DataFrame, name: str, to: str) -> DataFrame:
    """Cast a column in place to ``'int'`` (as :func:`cast_score`) or ``'str'``."""
    if to == "int":
        return df.withColumn(name, cast_score(F.col(name).cast("string")))
    if to == "str":
        return df.withColumn(name, F.col(name).cast("string"))
    raise ValueError(f"unsupported cast target {to!r}; use 'int' or 'str'")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count, row count and null ratio of every column, in one pass.

    One aggregate with a ``count_if`` per column (partial aggregation on every
    partition, a single-row final merge), then unpivoted to a row per column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("__rows").alias("row_count"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ])).alias("p"),
    )
    return stacked.select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.when(F.col("row_count") > 0, F.col("p.null_count") / F.col("row_count"))
        .cast("double").alias("null_ratio"),
    )


def _null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column null counts; one small row reaches the driver."""
    prof = null_profile(df).collect()
    rows = prof[0]["row_count"] if prof else 0
    return rows, {r["column_name"]: r["null_count"] for r in prof}


def sparse_columns(df: DataFrame, max_null_ratio: float = 0.7) -> list[str]:
    """Columns whose null ratio is strictly above ``max_null_ratio``."""
    rows, counts = _null_counts(df)
    if rows == 0:
        return []
    return [c for c in df.columns if counts[c] / rows > max_null_ratio]


def drop_sparse_columns(df: DataFrame, max_null_ratio: float = 0.7) -> DataFrame:
    """Drop every column with a null ratio above ``max_null_ratio`` (0.7 stays)."""
    sparse = set(sparse_columns(df, max_null_ratio))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in sparse])


def apply_null_policy(df: DataFrame, max_null_ratio: float = 0.7) -> DataFrame:
    """Null policy measured once on the input.

    Columns above ``max_null_ratio`` are dropped; every row with a null in a
    kept column that has nulls is removed.  Both decisions come from one
    aggregate over the input.
    """
    rows, counts = _null_counts(df)
    if rows == 0:
        return df
    kept = [c for c in df.columns if counts[c] / rows <= max_null_ratio]
    with_nulls = [c for c in kept if counts[c] > 0]
    out = df.select(*[F.col(f"`{c}`") for c in kept])
    if with_nulls:
        out = out.na.drop(how="any", subset=with_nulls)
    return out


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column; NaN counts as missing too."""
    return df.na.drop(how="any")


def dedup_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows equal in every column (or in ``subset``) collapse to one."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def dedup_keep_smallest(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per distinct ``keys``, keeping the smallest ``id_col``.

    A hash aggregate with map-side partial ``min``: a hot key costs one partial
    row per partition, not one row per occurrence.
    """
    return df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col, *keys)


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in a fixed order (a per-partition top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)
