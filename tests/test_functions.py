"""Column functions on small hand-built rows, including odd ones."""

import pytest
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from starcast.functions import scores, text
from starcast.functions.porter import stem
from starcast.functions.stemming import stem_texts, stem_tokens
from starcast.operators.text_prep import preprocess


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_cast_score(spark):
    raw = ["4", " 4 ", "4.7", "x", "", "3000000000", None, "5.0", "-1", "+4", "five", "N/A", "4.", "0", "6",
           "-0.5", "\t4"]
    want = [4, 4, 4, None, None, None, None, 5, -1, 4, None, None, None, 0, 6, 0, None]
    assert column(one_col(spark, raw), scores.cast_score("v")) == want


def test_star_label_keeps_only_one_to_five(spark):
    assert column(one_col(spark, ["0", "1", "5", "6", "-1", None]), scores.star_label("v")) == \
        [None, 1, 5, None, None, None]


def test_parse_classifier_label(spark):
    raw = ["3 stars", "1 star", "LABEL_0", "10", "positive", "", None, "5 Stars", "stars"]
    assert column(one_col(spark, raw), scores.parse_classifier_label("v")) == \
        [3, 1, 0, 1, None, None, None, 5, None]


def test_parse_generator_answer(spark):
    # Made-up model answers.
    raw = ["4", "Rating: 4.", " 2", "3 stars", "4.5", "10", "6", "0", "positive", "I think 4", "3/5", "five",
           "", None, "a4 5", "x_3 2"]
    want = [4, 4, 2, 3, 4, None, None, None, None, 4, 3, None, None, None, 5, 2]
    assert column(one_col(spark, raw), scores.parse_generator_answer("v")) == want


def test_trim_only_outer_spaces(spark):
    raw = [" \tkeep\u00a0 ", "   ", None, "a  b"]
    assert column(one_col(spark, raw), text.trim_spaces("v")) == ["\tkeep\u00a0", "", None, "a  b"]


def test_lowercase_unicode(spark):
    raw = ["CAFÉ", "Ａ", "İ", None]
    assert column(one_col(spark, raw), text.lowercase("v")) == ["café", "ａ", "i\u0307", None]


def test_tokenize_ascii_words(spark):
    raw = ["Don't stop<br />CAFÉ crème_2 4.5", None, "   ", ""]
    got = column(one_col(spark, raw), text.tokenize("v"))
    assert got == [["don", "t", "stop", "br", "caf", "cr", "me_2", "4", "5"], [], [], []]


def test_tokenize_matches_regex_tokenizer(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/review_feed.parquet").filter(F.col("text").isNotNull())
    ours = feed.select("review_id", "loaded_at", text.tokenize("text").alias("ours"))
    theirs = RegexTokenizer(inputCol="text", outputCol="theirs", pattern="\\W").transform(feed)
    joined = ours.join(theirs.select("review_id", "loaded_at", "theirs"), ["review_id", "loaded_at"])
    assert joined.filter(F.col("ours") != F.col("theirs")).count() == 0


def test_remove_stop_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(0, ["a1", "the", "a1"]), (1, []), (2, ["Not", "good", "no"])],
                               "i int, v array<string>")
    assert column(df, text.remove_stop_words("v")) == [["a1", "a1"], [], ["good"]]


def test_stop_words_match_stop_words_remover(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/review_feed.parquet").select(
        "review_id", "loaded_at", text.tokenize("text").alias("tokens"))
    ours = feed.withColumn("ours", text.remove_stop_words("tokens"))
    theirs = StopWordsRemover(inputCol="tokens", outputCol="theirs").transform(ours)
    assert theirs.filter(F.col("ours") != F.col("theirs")).count() == 0
    assert len(text.default_stop_words()) == 181


def test_porter_examples_from_the_paper():
    pairs = {"caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
             "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled",
             "motoring": "motor", "sing": "sing", "hopping": "hop", "tanned": "tan", "falling": "fall",
             "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi",
             "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
             "generalizations": "gener", "oscillators": "oscil", "triplicate": "triplic",
             "electrical": "electr", "goodness": "good", "adjustment": "adjust", "adoption": "adopt",
             "controll": "control", "roll": "roll", "probate": "probat", "rate": "rate", "cease": "ceas",
             "a": "a", "is": "is", "4": "4"}
    assert {w: stem(w) for w in pairs} == pairs


def test_stem_tokens_udf_keeps_length_and_nulls_become_empty(spark):
    df = spark.createDataFrame([(0, ["caresses", "ponies", "hopping", "relational", "ponies"]), (1, None),
                                (2, [])], "i int, v array<string>")
    got = column(stem_tokens(df, "v", "s"), "s")
    assert got == [["caress", "poni", "hop", "relat", "poni"], [], []]


ODD_TEXTS = ["", None, " ", "one", "The cats' running_shoes; the DOGS", "caf\u00e9s \u0130stanbul 5\u212ags", "a-b-c-d", "\nx\ty\0z  ", "ponies " * 30,
             "!" * 50_000, "word, " * 20_000]


def test_stems_of_whole_texts_equal_those_of_their_tokens(spark):
    df = one_col(spark, ODD_TEXTS).withColumn("v", text.lowercase("v"))
    df = stem_texts(stem_tokens(df.withColumn("t", text.remove_stop_words(text.tokenize("v"))), "t", "a"), "v", "b")
    assert column(df, "a") == column(df, "b")


def test_stems_alone_need_no_token_arrays(spark):
    plan = preprocess(one_col(spark, ODD_TEXTS), "v", None).select("stems")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan


def test_hashing_buckets(spark):
    df = spark.createDataFrame([(0, ["a", "ab", "abc", "good", "a"])], "i int, v array<string>")
    vec = HashingTF(inputCol="v", outputCol="tf", numFeatures=2000).transform(df).first()["tf"]
    assert dict(zip(vec.indices.tolist(), vec.values.tolist())) == {467: 2.0, 919: 1.0, 1976: 1.0, 168: 1.0}


def test_combine_text_columns(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    assert df.select(text.combine_text_columns(["a", "b"])).first()[0] == "a:\nx\n\nb:\n\n\n"


@pytest.mark.parametrize("max_chars", [5, 2000])
def test_build_prompt_cuts_review_not_the_cue(spark, max_chars):
    review = "great coffee " * 100
    df = spark.createDataFrame([(review,), ("ok",)], "t string")
    prompts = [r[0] for r in df.select(text.build_prompt("t", max_chars)).collect()]
    assert prompts[0] == text.PROMPT_PREFIX + review[:max_chars] + text.PROMPT_SUFFIX
    assert prompts[0].endswith("Rating:") and prompts[1].count("ok") == 1
    assert prompts[0].replace(review[:max_chars], "") == prompts[1].replace("ok", "")
