"""Hashed term frequencies and TF-IDF.

Terms are hashed with Spark's ``HashingTF`` (32-bit MurmurHash3, seed 42, a
non-negative modulo of the bucket count), so no vocabulary has to be built or
shipped.  Sparse vectors are turned into (index, value) rows JVM-side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, IDFModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 2000


def hashing_tf(terms_col: str, out_col: str, num_buckets: int = NUM_BUCKETS) -> HashingTF:
    return HashingTF(inputCol=terms_col, outputCol=out_col, numFeatures=num_buckets)


def sparse_entries(vector_col: str) -> Column:
    """Array of (index, value) structs of an ML vector, without a Python round trip.

    A vector with many entries is stored densely: all its values, no indices.
    """
    stored = F.unwrap_udt(F.col(vector_col))
    places = F.transform(stored["values"], lambda _, i: i)
    return F.arrays_zip(F.coalesce(stored["indices"], places).alias("index"), stored["values"].alias("value"))


def explode_vector(df: DataFrame, key_cols: list[str], vector_col: str,
                   index_name: str = "index", value_name: str = "value") -> DataFrame:
    """One row per stored entry of a vector."""
    e = df.select(*key_cols, F.explode(sparse_entries(vector_col)).alias("e"))
    return e.select(*key_cols, F.col("e.index").cast("int").alias(index_name),
                    F.col("e.value").cast("double").alias(value_name))


def term_frequencies(df: DataFrame, terms_col: str = "stems", out_col: str = "tf",
                     num_buckets: int = NUM_BUCKETS) -> DataFrame:
    return hashing_tf(terms_col, out_col, num_buckets).transform(df)


def fit_idf(tf: DataFrame, tf_col: str = "tf", out_col: str = "tfidf") -> IDFModel:
    """Fit ln((m + 1) / (df + 1)) per bucket; m counts every row, also empty ones."""
    return IDF(inputCol=tf_col, outputCol=out_col, minDocFreq=0).fit(tf)


def idf_table(model: IDFModel) -> list[tuple[int, int, float]]:
    """(bucket, df, idf) for every bucket seen in at least one document.

    Bounded by the bucket count, a model parameter, not by the data.
    """
    doc_freq = model.docFreq
    idf = model.idf.toArray()
    return [(i, int(d), float(idf[i])) for i, d in enumerate(doc_freq) if d > 0]


def text_features(columns: list[str], num_buckets: int = NUM_BUCKETS,
                  terms_suffix: str = "_stems", out_col: str = "features") -> Pipeline:
    """TF-IDF of several text columns, each with its own weights, concatenated in column order.

    Column i's bucket b lands at feature index i * num_buckets + b.  The counts are put together
    first, so one pass over the rows finds the document frequencies of all columns.
    """
    counts = [hashing_tf(f"{c}{terms_suffix}", f"{c}_tf", num_buckets) for c in columns]
    together = VectorAssembler(inputCols=[f"{c}_tf" for c in columns], outputCol=f"{out_col}_tf")
    return Pipeline(stages=[*counts, together, IDF(inputCol=f"{out_col}_tf", outputCol=out_col, minDocFreq=0)])
