"""Finding benchmark passages in training documents by winnowing.

A *window* is ``WINDOW`` words in a row; a benchmark item that is shorter is
one window of its own length.  Winnowing keeps, of the hashed ``GRAM``-word
sequences inside a window, the smallest.  Two equal windows always keep the
same one, so looking up only the kept hashes finds every shared window, and
long documents keep about two hashes for seven words.  In documents with such
a hit, each window is then extended to its full words and compared with the
item's, so that no chance hit remains.

Everything is a DataFrame expression.  Documents are matched against the
benchmark, never with each other, and what a passage shared by many documents
adds is a row for each of its places.

Defined results: a null text has no words.  Items without words match nothing;
repeated items count as one.  Repeated documents each get their own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.quality_rules import let
from starcast.llm.storage import job_dir, row_key, sized, stored

WINDOW = 10
GRAM = 5

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case; other scripts count as letters."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def window_minima(words: Column, window: int) -> Column:
    """For every window of ``words``, the smallest hash of the sequences in it."""
    gram = min(GRAM, window)
    def minima(w: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - gram),
                            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(gram)]))
        if window == gram:
            return grams
        return let(grams, lambda g: F.transform(
            F.sequence(F.lit(0), F.size(w) - window),
            lambda i: F.least(*[F.get(g, i + k) for k in range(window - gram + 1)])))
    return F.when(F.size(words) < window, F.array().cast("array<bigint>")).otherwise(let(words, minima))


def windows(words: Column, minima: Column, window: int) -> Column:
    """Every window as (start, length, kept hash, its words)."""
    return F.transform(minima, lambda kept, start: F.struct(
        start.alias("start"), F.lit(window).alias("length"), kept.alias("kept"),
        F.array_join(F.slice(words, start + 1, window), " ").alias("words")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """One row for every different window of every item: item_id, length, kept, words."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    parts = None
    for n in range(1, WINDOW + 1):
        own = items.filter(F.size("w") == n if n < WINDOW else F.size("w") >= n)
        own = own.select("item_id", F.explode(windows(F.col("w"), window_minima(F.col("w"), n), n)).alias("at"))
        parts = own if parts is None else parts.unionAll(own)
    return parts.select("item_id", "at.length", "at.kept", "at.words").distinct()


def words_covered(places: Column) -> Column:
    """How many words the (start, length) places cover together."""
    return F.aggregate(
        F.array_sort(places), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["words"] + F.greatest(F.lit(0), at["start"] + at["length"]
                                        - F.greatest(seen["end"], at["start"]))).alias("words"),
            F.greatest(seen["end"], at["start"] + at["length"]).alias("end")),
        lambda seen: seen["words"].cast("bigint"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, text_hash, n_words, n_hit and the matching item_ids.

    ``benchmark`` has item_id and text.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "decontamination")
    items = stored(item_windows(benchmark), f"{folder}/items")
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())  # ten at most

    split = docs.select(row_key().alias("row"), plain_words(F.col("text")).alias("w"))
    kept = F.concat(*[window_minima(F.col("w"), n) for n in lengths] or [F.array().cast("array<bigint>")])
    prints = stored(split.select("row", F.size("w").cast("bigint").alias("n_words"),
                                 F.array_distinct(kept).alias("kept")), f"{folder}/prints")
    suspects = stored(
        prints.select("row", F.explode("kept").alias("kept"))
        .join(sized(stored(items.select("kept").distinct(), f"{folder}/kept")), "kept")
        .select("row").distinct(), f"{folder}/suspects")

    split = docs.select(row_key().alias("row"), "text").join(sized(suspects), "row", "left_semi").dropDuplicates(["row"]).select(
        "row", plain_words(F.col("text")).alias("w"))
    places = F.concat(*[windows(F.col("w"), window_minima(F.col("w"), n), n) for n in lengths]
                      or [F.expr("cast(array() as array<struct<start:int,length:int,kept:bigint,words:string>>)")])
    hits = (
        split.select("row", F.explode(places).alias("at")).select("row", "at.*")
        .join(sized(items), ["kept", "length", "words"])
        .groupBy("row").agg(F.collect_set("item_id").alias("items"),
                            F.collect_set(F.struct("start", "length")).alias("places"))
        .select("row", "items", words_covered(F.col("places")).alias("n_hit")))
    return (
        prints.select("row", "n_words").join(sized(stored(hits, f"{folder}/hits")), "row", "left")
        .select("row.*", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items")))
