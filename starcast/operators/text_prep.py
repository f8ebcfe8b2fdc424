"""Review text preparation: trim, lower-case, tokenise, stop words, length filter, stems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.stemming import stem_texts
from starcast.functions.text import lowercase, remove_stop_words, tokenize, trim_spaces

MIN_TOKENS = 20


def normalise_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Trim outer spaces, then lower-case, in place."""
    return df.withColumn(text_col, lowercase(trim_spaces(text_col)))


def min_token_filter(df: DataFrame, tokens_col: str = "tokens", min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Keep rows with at least ``min_tokens`` tokens (counted before stop-word removal)."""
    return df.filter(F.size(tokens_col) >= min_tokens)


def preprocess(df: DataFrame, text_col: str = "text", min_tokens: int | None = MIN_TOKENS,
               prefix: str = "") -> DataFrame:
    """The standard text preparation on one text column.

    Adds ``{prefix}tokens``, ``{prefix}clean_tokens`` and ``{prefix}stems``;
    the text itself is trimmed and lower-cased in place.  With ``min_tokens``
    set, short rows are dropped before the (Python) stemming step so no
    stemming work is spent on them.
    """
    tokens, clean, stems = f"{prefix}tokens", f"{prefix}clean_tokens", f"{prefix}stems"
    out = normalise_text(df, text_col).withColumn(tokens, tokenize(text_col))
    if min_tokens is not None:
        out = min_token_filter(out, tokens, min_tokens)
    out = out.withColumn(clean, remove_stop_words(tokens))
    return stem_texts(out, text_col, stems)


def preprocess_columns(df: DataFrame, text_cols: list[str], min_tokens: int | None = MIN_TOKENS) -> DataFrame:
    """The text preparation on several text columns at once.

    Each column ``c`` is trimmed and lower-cased in place and gets
    ``c_tokens``, ``c_tokens_clean`` and ``c_tokens_stemmed``.  With
    ``min_tokens`` set, a row is kept only when every column has at least that
    many tokens.
    """
    out = df
    for c in text_cols:
        out = normalise_text(out, c).withColumn(f"{c}_tokens", tokenize(c))
    if min_tokens is not None:
        for c in text_cols:
            out = min_token_filter(out, f"{c}_tokens", min_tokens)
    for c in text_cols:
        out = out.withColumn(f"{c}_tokens_clean", remove_stop_words(f"{c}_tokens"))
        out = stem_texts(out, c, f"{c}_tokens_stemmed")
    return out


def token_length_stats(df: DataFrame, label_col: str = "score", text_col: str = "text",
                       short_below: int = MIN_TOKENS) -> DataFrame:
    """Per label: rows, short rows, and min / max / mean token count."""
    n = F.size(tokenize(text_col))
    agg = df.groupBy(F.col(label_col).alias(label_col)).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if(n < short_below).cast("bigint").alias("short_reviews"),
        F.min(n).cast("int").alias("min_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
        F.avg(n).cast("double").alias("mean_tokens"),
    )
    return agg


def token_length_quantiles(df: DataFrame, label_col: str = "score", text_col: str = "text",
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of token counts per label.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a label
    holding most rows is summarised before the shuffle; relative rank error is
    ``1 / accuracy``.
    """
    n = F.size(tokenize(text_col))
    agg = df.groupBy(F.col(label_col).alias(label_col)).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(label_col, "reviews", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def top_terms_per_label(df: DataFrame, k: int = 50, label_col: str = "score",
                        stems_col: str = "stems") -> DataFrame:
    """The ``k`` stems in most documents of each label; ties to the smaller stem.

    Document frequency is a hash aggregate on (label, stem).  The rank filter
    over a window is planned with a partial group limit before the shuffle, so
    each label's vocabulary is cut to ``k`` candidates per partition first.
    """
    per_doc = df.select(F.col(label_col), F.explode(F.array_distinct(F.col(stems_col))).alias("stem"))
    docs = per_doc.groupBy(label_col, "stem").agg(F.count(F.lit(1)).alias("docs"))
    w = Window.partitionBy(label_col).orderBy(F.col("docs").desc(), F.col("stem").asc())
    top = docs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    label_rows = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("label_rows"))
    return top.join(label_rows, label_col).select(
        label_col, F.col("rank").cast("int"), "stem", F.col("docs").cast("bigint"),
        (F.col("docs") / F.col("label_rows")).alias("doc_share"))

