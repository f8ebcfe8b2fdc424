"""From raw documents to encoded training texts, in five stages.

Each stage takes what the one before kept and returns whole documents; the last
adds their SentencePiece ids.  ``run`` writes every stage's result as Parquet
in the shared storage and reads it again, so a lost executor never costs more
than the stage at hand.  Null texts and texts without words don't pass the
first stage; empty tables pass all stages as empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.credentials import learn_formats, mask_secrets
from starcast.llm.decontamination import find_contamination
from starcast.llm.near_dedup import find_near_duplicates
from starcast.llm.quality_rules import apply_quality_rules
from starcast.llm.queries import piece_model, read
from starcast.llm.sentencepiece_bpe import encode_texts
from starcast.llm.storage import job_dir, row_key, sized, stored

#: Per cent of common shingles from which on two documents are near-duplicates.
NEAR = 80


def _without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the rows with the doc_id and text_hash of ``rows``."""
    gone = sized(stored(rows.select(F.struct("doc_id", "text_hash").alias("_row")).distinct(), job_dir(docs.sparkSession, name)))
    return docs.withColumn("_row", row_key()).join(gone, "_row", "left_anti").drop("_row")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = apply_quality_rules(docs, read(spark, tables_dir, "labels"))
    return _without(docs, judged.filter("not kept"), "rejected")


def keep_different(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each repeated row."""
    found = stored(find_near_duplicates(docs, NEAR), job_dir(spark, "groups"))
    repeated = stored(found.filter("kept").groupBy("doc_id", "text_hash").count().filter("count > 1"),
                      job_dir(spark, "repeated"))
    others = _without(docs, found.filter("not kept").select("doc_id", "text_hash").unionAll(
        repeated.select("doc_id", "text_hash")), "copies")
    once = docs.withColumn("_row", row_key()).join(
        sized(repeated.select(F.struct("doc_id", "text_hash").alias("_row"))), "_row", "left_semi")
    return others.unionByName(once.dropDuplicates(["_row"]).drop("_row"))


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = find_contamination(docs, read(spark, tables_dir, "benchmark"))
    return _without(docs, found.filter("n_hit > 0"), "contaminated")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the credentials in the texts."""
    return mask_secrets(docs, learn_formats(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of the texts."""
    return encode_texts(docs, piece_model(), decoded=False)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_different),
    ("benchmark decontamination", keep_unseen),
    ("secrets", hide_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read(spark, tables_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
