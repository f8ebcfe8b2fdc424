"""Quality rules whose cutoffs are chosen under a bound on wrongly rejected documents.

A document is rejected when any signal of its text (the share of symbols, of
repeated lines, ...) reaches a multiple of what edited prose shows now and then.
That multiple is not set by hand.  It is tested on documents labelled good or
bad: a cutoff may be used in a stratum only if an exact binomial test shows
that it rejects no more than the allowed share of the good documents there.
The cutoffs are tested in a fixed order, from the one that rejects least
onwards, and the first failure ends the tests.  So a wrong cutoff can pass only
if the first wrong one does, and each test has the full level and the full
share, however many cutoffs there are.  About 150 good documents are enough for
a stratum; with fewer no test can pass, and the stratum keeps every document
that the fixed rules keep.

Everything is a DataFrame expression.  Texts are read once, into a narrow table
of signals.

Defined results: a null or blank text has no words, all its counts are 0, and
the fixed rules reject it.  Repeated rows each get their own result.  Documents
without a language code of two or three letters form one stratum, ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.storage import job_dir, row_key, stored

#: Largest share of good documents that the signals may reject in a stratum.
FALSE_REJECTION = 0.02
#: Largest chance that a stratum breaks that promise.
ERROR_LEVEL = 0.05
#: The signals, all of which are shares of words, lines or characters, and what edited prose shows now and then.
USUAL_SHARES = {"symbol_share": 0.01, "capital_share": 0.1, "repeated_line_share": 0.1, "repeated_word_share": 0.1}
#: The multiples of the usual shares that are tried as cutoffs, in this order: each rejects all that the one before does.
CUTOFFS = (100.0, 75.0, 50.0, 40.0, 30.0, 20.0, 15.0, 10.0, 7.5, 5.0, 4.0, 3.0, 2.0, 1.5, 1.0)
#: Shortest text, in words, and largest share of repeated words that the fixed rules accept.
MIN_WORDS = 50
MAX_REPEATED = 0.5

SPACES = " \t\n\u000b\f\r"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words between white space; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


#: Longest text, in words, whose windows are sorted as single numbers.
PACKED_WORDS = 50_000


def repeated_words(window_keys: Column, packed: bool) -> Column:
    """Words inside three-word windows that occur twice or more.

    ``window_keys`` holds a sorted key for each window: its hash and position, or if
    ``packed`` one number with the hash above the position.  Equal windows are neighbours there, and the positions of
    those that have an equal neighbour, in order, give the words they cover.
    """
    def covered(keys: Column) -> Column:
        size = F.size(keys)
        bits = F.length(F.bin(size))
        window = lambda key: F.call_function("shiftright", key, bits) if packed else key["hash"]
        position = lambda key: key - F.call_function("shiftleft", window(key), bits) if packed else key["at"]
        repeated = F.filter(keys, lambda key, i: (
            ((i > 0) & (window(key) == window(F.get(keys, i - 1))))
            | ((i < size - 1) & (window(key) == window(F.get(keys, i + 1))))))
        return let(F.array_sort(F.transform(repeated, position)), lambda at: F.aggregate(
            at, F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-3).cast("bigint").alias("last")),
            lambda seen, p: F.struct(
                (seen["words"] + F.least(F.lit(3).cast("bigint"), p - seen["last"])).alias("words"),
                p.alias("last")),
            lambda seen: seen["words"]))
    return F.when(F.size(window_keys) < 2, F.lit(0).cast("bigint")).otherwise(let(window_keys, covered))


def window_keys(words: Column) -> Column:
    """For each three-word window its hash, with the position in the lowest bits."""
    def keys(w: Column) -> Column:
        last = F.size(w) - 2
        bits = F.length(F.bin(last))
        return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), last - 1),
            lambda i: F.call_function("shiftleft", F.call_function("shiftright", F.xxhash64(
                F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), bits), bits) + i))
    return let(words, keys)


def long_window_keys(words: Column) -> Column:
    """The same as hash and position apart, for texts so long that their positions would take too many bits of the hash; else null."""
    return F.when(F.size(words) > PACKED_WORDS, let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.cast("bigint").alias("at")))))


def text_signals(docs: DataFrame) -> DataFrame:
    """One narrow row a document: doc_id, text_hash, stratum, the counts and the signals of its text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    stratum = F.when(F.col("lang").rlike("^[a-z]{2,3}$"), F.col("lang")).otherwise("other")
    return (
        docs.select(row_key().alias("row"), stratum.alias("stratum"), text.alias("text"), split_words(text).alias("words"))
        .select(
            "row", "stratum",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.translate("text", SPACES, "")).cast("bigint").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
            (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")))
            .cast("bigint").alias("n_capitals"),
            lines.alias("lines"),
            F.when(F.size("words") <= PACKED_WORDS, F.sort_array(window_keys(F.col("words")))).alias("keys"),
            F.sort_array(long_window_keys(F.col("words"))).alias("long_keys"))
        .select(
            "row.*", "stratum", "n_words", "word_chars", "n_symbols", "n_capitals",
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.when(F.col("keys").isNotNull(), repeated_words(F.col("keys"), True))
            .otherwise(repeated_words(F.col("long_keys"), False)).alias("n_repeat_words"))
        .withColumns({
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))}))


def log_binomial_tail(n: Column, k: Column, share: float) -> Column:
    """log P(at most ``k`` of ``n``), each with the chance ``share``.

    The largest term, that of ``k``, is taken as a logarithm, so it can't
    underflow; the others follow from it by their ratios.
    """
    n, k = n.cast("double"), k.cast("double")
    steps = F.when(k >= 1, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    log_choose = F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.log((n - k + i) / i))
    ratios = F.aggregate(
        steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda seen, i: let(
            seen["term"] * (k - i + 1) / (n - k + i) * ((1 - share) / share),
            lambda term: F.struct(term.alias("term"), (seen["total"] + term).alias("total"))),
        lambda seen: seen["total"])
    return log_choose + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)) + F.log(ratios)


def excess() -> Column:
    """The most telling signal of a text, as a multiple of its usual share."""
    return F.greatest(*[F.col(signal) / usual for signal, usual in USUAL_SHARES.items()])


def choose_cutoffs(signals: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                   error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row a stratum with its ``cutoff``; null where no cutoff passes the test or is of use.

    ``labels`` has doc_id and quality (1 good, 0 bad; the smallest if several).
    Of the cutoffs that pass, the one is taken that rejects the most bad
    documents less good ones, and the highest of equals.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    labelled = signals.filter(~F.col("base_failed")).join(known, "doc_id").select(
        "stratum", (F.col("quality") == 1).alias("is_good"), excess().alias("excess"))
    counts = [F.count_if("is_good").alias("n")]
    for i, cutoff in enumerate(CUTOFFS):
        over = F.col("excess") >= cutoff
        counts += [F.count_if(over & F.col("is_good")).alias(f"good_{i}"), F.count_if(over & ~F.col("is_good")).alias(f"bad_{i}")]
    tried = labelled.groupBy("stratum").agg(*counts).select("stratum", "n", F.posexplode(F.array(*[
        F.struct(F.lit(cutoff).alias("cutoff"), F.col(f"good_{i}").alias("good"), F.col(f"bad_{i}").alias("bad"))
        for i, cutoff in enumerate(CUTOFFS)])).alias("step", "rule")).select("stratum", "n", "step", "rule.*")
    passed = (F.col("good") < false_rejection * F.col("n")) & (
        log_binomial_tail(F.col("n"), F.col("good"), false_rejection) <= F.log(F.lit(error_level)))
    gain = F.col("bad") - F.col("good")
    steps = tried.groupBy("stratum").agg(
        F.min(F.when(~passed, F.col("step"))).alias("failed"),
        F.collect_list(F.when(gain > 0, F.struct(gain.alias("gain"), "cutoff", "step"))).alias("useful"))
    return steps.select("stratum", F.array_max(F.filter(
        "useful", lambda rule: rule["step"] < F.coalesce("failed", F.lit(len(CUTOFFS)))))["cutoff"].alias("cutoff"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                        error_level: float = ERROR_LEVEL) -> DataFrame:
    """The counts and signals of every document, the fixed rules' verdict and the final one, ``kept``.

    ``docs`` has doc_id, text and lang; other columns are ignored.
    """
    signals = stored(text_signals(docs), job_dir(docs.sparkSession, "quality-signals"))
    # There are at most 26^2 + 26^3 + 1 strata, so the cutoffs are always small.
    cutoffs = F.broadcast(choose_cutoffs(signals, labels, false_rejection, error_level))
    rejected = F.coalesce(excess() >= F.col("cutoff"), F.lit(False))
    return signals.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)
