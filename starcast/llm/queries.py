"""Every operator applied to whole tables: ``query(spark, tables_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), each
in ``<tables_dir>/<name>.parquet``.  Where a model is trained, the documents
are split by a checksum of their id, and ``held_out`` marks those that the
model has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.byte_bpe import encode_bytes
from starcast.llm.credentials import find_secrets, learn_formats
from starcast.llm.decontamination import find_contamination
from starcast.llm.language_id import identify_language, train_language_model
from starcast.llm.main_text import extract_main_text
from starcast.llm.near_dedup import find_near_duplicates
from starcast.llm.ngram_trie import score_texts, train_ngram_model
from starcast.llm.quality_rules import apply_quality_rules
from starcast.llm.sentencepiece_bpe import encode_texts
from starcast.llm.storage import job_dir, sized, stored
from starcast.llm.toxicity import score_toxicity, train_toxicity_model
from starcast.llm.warc_archive import archive_pages


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part that a document falls into, 0 to ``parts`` - 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and which document of it is kept."""
    return find_near_duplicates(read(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    labels = stored(read(spark, tables_dir, "labels").filter((fold(5) != 0) & F.col("doc_id").isNotNull())
                    .groupBy("doc_id").agg(F.max("toxic").alias("toxic")), job_dir(spark, "toxicity-labels"))
    model = train_toxicity_model(docs.join(sized(labels), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of each document, by single words and by the n-gram model."""
    docs = read(spark, tables_dir, "documents")
    model = train_ngram_model(docs.filter(fold(5) != 1))
    return score_texts(docs, model).select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(fold(4) != 2))
    return identify_language(docs.select("doc_id", "text"), model).withColumn("held_out", fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in each document: how many of each kind, and where."""
    docs = read(spark, tables_dir, "documents")
    found = find_secrets(docs, learn_formats(docs))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality signals of each document, and whether the rules keep it."""
    return apply_quality_rules(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file in ``folder``, or else in that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text again."""
    docs = encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), piece_model())
    return docs.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                       F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many byte-pair tokens each document has, and digests of the ids and of the bytes that they give again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = encode_bytes(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks, packed=True)
    digest = lambda c: F.sha2(F.coalesce(c, F.lit(b"")), 256)
    return docs.select("doc_id", F.coalesce(F.floor(F.octet_length("ids") / 4), F.lit(0)).cast("bigint").alias("n_tokens"),
                       digest("ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as read back from the WARC archives that it was written to."""
    return archive_pages(read(spark, tables_dir, "pages")).drop("url", "html")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
