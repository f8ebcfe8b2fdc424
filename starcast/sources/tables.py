"""Reading the review tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REVIEW_FEED = "review_feed"
REVIEW_UPLOADS = "review_uploads"
SCORING_RUNS = "scoring_runs"
MODEL_SCORES = "model_scores"
MODEL_ANSWERS = "model_answers"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, ``<tables_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_new_rows(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Add the rows whose ``key`` the table at ``path`` lacks, and return the whole table.

    Stored rows are never changed or removed.  Merging the same rows again adds
    none, and a merge that broke off halfway is completed by the next one.
    """
    spark = rows.sparkSession
    found = F.struct(*key).alias("_key")
    stored = read_if_there(spark, path, rows.schema).select(found)
    new = rows.dropDuplicates(key).withColumn("_key", found).join(stored, "_key", "left_anti").drop("_key")
    new.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_table(df: DataFrame, path: str, folders_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reads that filter by the columns ``folders_by`` skip the other rows' files.

    Reading back cuts the lineage, so later stages restart from the written
    files and not from the original sources if an executor is lost.
    """
    df.write.mode("errorifexists").parquet(path, partitionBy=folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if folders_by else df.sparkSession.read.parquet(path)
