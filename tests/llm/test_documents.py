"""Operators on documents against plain versions, exact round trips and held-out labels."""

import math
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.llm import byte_bpe, credentials, decontamination, language_id, near_dedup, ngram_trie, quality_rules, queries
from starcast.llm import sentencepiece_bpe, toxicity
from starcast.llm.storage import text_sample
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string"


def made_up_rows():
    """Invented texts: random words with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgéñ", k=rng.randint(2, 7))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(40, 120)))) for i in range(60)]
    for i in range(40):  # a large group of near copies of one text
        w = rows[0][1].split()
        for _ in range(rng.randint(0, 3)):
            w[rng.randrange(len(w))] = rng.choice(vocabulary)
        rows.append((100 + i, " ".join(w)))
    passage = " ".join(rng.choices(vocabulary, k=14))
    rows += [(200 + i, f"{rows[i][1]}\n{passage}. {rows[i + 1][1]}") for i in range(5)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "a b"), (304, "A  b"), (305, rows[3][1]), (3, rows[3][1]),
             (306, "x y z x y z x y\n\nq\nq"), (307, "word " * 3000), (308, "*** ### é")]
    return rows, passage


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "en") for i, text in rows[0]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("similarity", [85, 80, 60])
def test_near_duplicates_equal_all_pairs(docs, rows, empty, similarity):
    found = near_dedup.find_near_duplicates(docs, similarity).collect()
    wanted = plain.near_groups(rows[0], similarity)
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == Counter(
        (i, len(plain.shingles(t)), wanted[i, t], wanted[i, t] == i) for i, t in rows[0])
    assert near_dedup.find_near_duplicates(empty).count() == 0


def test_contamination_equals_plain_search(spark, docs, rows, empty):
    items = [(1, rows[1]), (1, rows[1]), (2, "x y"), (3, None), (4, "…"), (5, "É b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    index = plain.item_places(items)
    found = decontamination.find_contamination(docs, benchmark).collect()
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in found)
    assert got == Counter((i, *plain.contamination(t, index)) for i, t in rows[0])
    assert sum(r.n_hit > 0 for r in found) >= 5
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_quality_counts_equal_plain_counts(spark, docs, rows, empty):
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    found = quality_rules.apply_quality_rules(docs, labels).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *plain.quality_counts(t)) for i, t in rows[0])
    assert all(r.kept != r.base_failed for r in found)  # too few labels to reject more
    assert quality_rules.apply_quality_rules(empty, labels).count() == 0


def test_long_texts_keep_whole_hashes(spark, monkeypatch):
    rng = random.Random(2)
    text = " ".join(rng.choices("abcdefghij", k=3000)) + " x y z x y z"
    docs = spark.createDataFrame([(1, text), (2, " ".join(map(str, range(100_000))))], "doc_id long, text string")
    monkeypatch.setattr(quality_rules, "PACKED_WORDS", 1000)
    found = {r.doc_id: r.n_repeat_words for r in quality_rules.text_signals(docs.withColumn("lang", F.lit("en"))).collect()}
    assert found == {1: plain.quality_counts(text)[-1], 2: 0}


def test_small_strata_get_a_cutoff(spark):
    # Invented texts and labels: 160 good and 10 bad documents are enough, 140 good ones are not.
    rng = random.Random(11)
    text = lambda marks: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) + " #" * marks
    rows = [(i, text(0), "de", 1) for i in range(160)] + [(200 + i, text(30), "de", 0) for i in range(10)]
    rows += [(300 + i, text(0), "fr", 1) for i in range(140)] + [(500 + i, text(30), "fr", 0) for i in range(10)]
    labelled = spark.createDataFrame(rows, f"{SCHEMA}, quality int")
    found = quality_rules.apply_quality_rules(labelled.drop("quality"), labelled.select("doc_id", "quality")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(200, 210))


def test_first_failure_ends_the_tests(spark):
    # Of 300 good documents 20 have a tenth of symbols; a lower cutoff would reject them and more bad ones.
    rows = [(i, "en", False, 0.1 if i < 20 else 0.0) for i in range(300)]
    rows += [(300 + i, "en", False, 0.3 if i < 5 else 0.02) for i in range(100)]
    signals = spark.createDataFrame(rows, "doc_id long, stratum string, base_failed boolean, symbol_share double").withColumns(
        {s: F.lit(0.0) for s in quality_rules.USUAL_SHARES if s != "symbol_share"})
    labels = signals.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    assert [tuple(r) for r in quality_rules.choose_cutoffs(signals, labels).collect()] == [("en", 30.0)]


def test_binomial_tail_is_exact(spark):
    for n, k, share in ((50, 3, 0.1), (400, 0, 0.01), (30, 30, 0.5)):
        wanted = sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
        tail = quality_rules.log_binomial_tail(F.lit(n), F.lit(k), share)
        assert math.exp(spark.range(1).select(tail).first()[0]) == pytest.approx(wanted)


def test_rising_sequences_are_read_and_searched_where_they_lie():
    rng = np.random.default_rng(4)
    for top in (5, 1000, 2**40, 2**63):
        keys = np.unique(rng.integers(0, top, 3000, dtype=np.uint64))
        file = np.frombuffer(b"".join(ngram_trie.joined(ngram_trie.rising(keys))), np.uint8)
        there = ngram_trie.Rising(ngram_trie.parted(file))
        assert (there.at(np.arange(len(keys))) == keys.astype(np.int64)).all()
        wanted = np.r_[keys, rng.integers(0, top, 500, dtype=np.uint64), np.uint64(top)]
        places = {int(k): i for i, k in enumerate(keys)}
        assert there.find(wanted).tolist() == [places.get(int(k), -1) for k in wanted]
    repeated = np.sort(rng.integers(0, 300, 2000)).astype(np.uint64)  # pointers of parents without children repeat
    assert (ngram_trie.Rising(ngram_trie.rising(repeated)).at(np.arange(2000)) == repeated.astype(np.int64)).all()


def test_frequent_words_have_small_numbers_and_packed_rows_come_back(spark, docs):
    model = ngram_trie.train_ngram_model(docs, files=3)
    texts = pa.array([r.text for r in docs.collect()])
    numbers, counts = ngram_trie.look_up(model.words, np.unique(ngram_trie.tokens(texts)[0]))
    for file in range(3):
        own = np.argsort(numbers)[np.sort(numbers) % 3 == file]
        assert (np.diff(counts[own]) <= 0).all()
    assert (ngram_trie.counts_of(model.words, numbers) == counts).all()

    keys = np.random.default_rng(5).zipf(1.5, (3, 5000)) % 70_000
    keys = keys[:, np.lexsort(keys[1::-1])]
    values = np.arange(5000) % 7
    sent = ngram_trie.squeezed_rows(keys, values)
    found = ngram_trie.unsqueezed_rows(sent)
    assert (found[0] == keys).all() and (found[1] == values).all()


def test_ngram_scores_equal_a_plain_model(spark, docs, rows, empty):
    model = ngram_trie.train_ngram_model(docs, files=3)
    share, likelihood = plain.ngram_model([t for _, t in rows[0]])
    assert (model.total, model.words.size) == (share.total, share.different)
    new = [(900, f"unmet {rows[0][0][1]} unmet a b unmet"), (901, "unmet"), (902, " ".join(reversed(rows[0][5][1].split())))]
    found = ngram_trie.score_texts(docs.unionByName(spark.createDataFrame([(*r, "en") for r in new], SCHEMA)), model)
    got = sorted(map(tuple, found.collect()))
    wanted = []
    for i, t in [*rows[0], *new]:
        tokens = [*plain.words(t), None]
        wanted.append((i, len(tokens), sum(w in share.counts for w in tokens), sum(math.log10(share(w)) for w in tokens),
                       likelihood(tokens)))
    for a, b in zip(got, sorted(wanted), strict=True):
        assert a[:3] == b[:3]
        assert a[3] == pytest.approx(b[3]) and a[4] == pytest.approx(b[4], abs=5e-4 * a[1])
    nothing = ngram_trie.train_ngram_model(empty, files=2)
    assert {r.n_known for r in ngram_trie.score_texts(docs, nothing).collect()} == {0}
    assert ngram_trie.score_texts(empty, model).count() == 0


def test_samples_share_their_places_among_labels(spark):
    texts = spark.range(20_000).selectExpr("CAST(id % 15000 AS STRING) AS text", "IF(id % 15000 < 300, 'fr', 'en') AS lang")
    taken = Counter(r.lang for r in text_sample(texts, "lang", 2000).collect())
    assert taken["fr"] == 300 and 1600 < taken["en"] <= 1700
    assert text_sample(texts, "lang", 20_000).count() == 15_000
    assert text_sample(texts.limit(0), "lang", 10).count() == 0


def test_pieces_equal_the_library_and_decode_exactly(docs, empty):
    import sentencepiece
    model = queries.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = docs.sparkSession.createDataFrame(
        [(i, t, None) for i, t in enumerate(["  a", "a  ", "a\nb\tc", "日本 😀x", "aaaaaaaaaaaaaaaaaaaa", "\r\n\0", "tokenization"])], SCHEMA)
    for row in sentencepiece_bpe.encode_texts(docs.unionByName(odd), model).collect():
        assert row.decoded == row.text
        assert row.pieces == (None if row.text is None else library.encode(row.text))
    assert sentencepiece_bpe.encode_texts(empty, model).count() == 0


def test_pieces_stay_right_when_remembered_pairs_replace_each_other(monkeypatch):
    import sentencepiece
    monkeypatch.setattr(sentencepiece_bpe, "PAIR_BITS", 4)
    model = queries.piece_model()
    rng = random.Random(5)  # for invented words
    texts = [" ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 12))) for _ in range(40)) for _ in range(50)]
    cache = sentencepiece_bpe.WordCache(sentencepiece_bpe.Vocabulary(model))
    found = sentencepiece_bpe.encode(pa.array(texts), cache).to_pylist()
    assert found == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert len(cache.vocab.pairs) == 16


def test_workers_forget_words_after_a_task():
    cache = sentencepiece_bpe.WordCache(sentencepiece_bpe.Vocabulary(queries.piece_model()))
    batches = sentencepiece_bpe.encoded(iter([pa.record_batch({"text": ["some words", None]})] * 2), cache, "text", ["pieces"])
    assert next(batches)["pieces"].to_pylist()[1] is None
    assert cache.numbers
    assert len(list(batches)) == 1
    assert not cache.numbers and not len(cache.pieces)


@pytest.mark.parametrize("step", ["describe", "sets", "pieces"])
def test_workers_take_little_memory_for_large_batches(step):
    rng = random.Random(9)  # for invented words
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(2_000)]
    texts = [" ".join(rng.choices(vocabulary, k=500)) for _ in range(700)]  # 2 MB
    numbers = list(range(len(texts)))
    batch = pa.record_batch({"doc_id": numbers, "text_hash": numbers, "text": texts})
    cache = sentencepiece_bpe.WordCache(sentencepiece_bpe.Vocabulary(queries.piece_model()))
    run = {"describe": near_dedup._describer(near_dedup.band_rows(80)), "sets": near_dedup._sets,
           "pieces": lambda batches: sentencepiece_bpe.encoded(batches, cache, "text", ["pieces"])}[step]
    tracemalloc.start()
    try:
        assert sum(len(part) for part in run(iter([batch]))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 15_000_000


def test_byte_pairs_equal_the_library(spark, docs, empty):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    rng = random.Random(8)
    odd = ["", "  a", "a\u00a0\u3000 b", "日本 😀x", "a" * 5001, " " * 4097, "ab" * 777 + "c", "<|endoftext|>", "it's we'll", "\r\n\0",
           *["".join(rng.choices("aehtrs 'ñ1!", k=60)) for _ in range(200)]]
    table = docs.unionByName(spark.createDataFrame([(i, t, None) for i, t in enumerate(odd)], SCHEMA)).selectExpr("*", "lang as ids")
    for row in byte_bpe.encode_bytes(table, ranks).collect():
        assert row.ids == (None if row.text is None else library.encode_ordinary(row.text))
        assert row.decoded == (None if row.text is None else row.text.encode())
    assert byte_bpe.encode_bytes(empty, ranks, packed=True).count() == 0


def test_secrets(spark, empty):
    # Invented credentials, made up for the test.
    rng = random.Random(3)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"é so password={key(18)} here" for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, f"bare {key(17)}7 end"), (92, "4929 1234567890123456"),
                                  (93, 'Token: "abc" api_key = x1'), (94, "AKIA" + "A1" * 8)], "doc_id long, text string")
    formats = credentials.learn_formats(docs)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in credentials.find_secrets(docs, formats).collect()}
    assert found[0] == [("assign", 5, 32)]
    assert (found[90], found[92], found[93]) == ([], [], [])
    assert found[91] == [("format", 5, 23)]
    assert found[94] == [("access", 0, 20)]
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(docs, formats).collect()}
    assert (masked[0], masked[90], masked[91]) == ("é so [secret] here", None, "bare [secret] end")
    assert credentials.learn_formats(empty) == []


def test_long_texts_full_of_hashes_take_seconds():
    # Invented hashes, made up for the test.
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(150_000))
    formats = [credentials.learn_format(text[:33_000].split())]
    begin = time.process_time()
    assert len(credentials.secret_spans(text, formats)) == 150_000
    assert time.process_time() - begin < 60


def test_short_and_long_credentials_of_a_known_format():
    # Invented credentials, made up for the test.
    rng = random.Random(4)
    key = lambda n: "".join(rng.choices("0123456789xyz", k=n - 2)) + "7x"
    formats = [credentials.learn_format([key(rng.randint(8, 30)) for _ in range(300)])]
    for value in (key(8), key(11), key(60)):
        assert [s[3] for s in credentials.secret_spans(f"bare {value} end", formats)] == [value]
    letters = [credentials.learn_format(["".join(rng.choices("abcdefghXYZ", k=10)) for _ in range(100)])]
    assert [s[3] for s in credentials.secret_spans("Ordinary well-known sentences hold aXbYcZdXeY here", letters)] == ["aXbYcZdXeY"]


@pytest.fixture(scope="module")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def test_held_out_toxicity(spark, tables):
    found = queries.toxicity(spark, tables).filter("held_out").join(queries.read(spark, tables, "labels"), "doc_id")
    right = {r.toxic: r.right for r in found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.98 and right[1] > 0.9


def test_a_quoting_text_does_not_bar_a_toxic_word():
    # Invented texts: one of 200 clean ones quotes the word that 20 toxic ones hold.
    texts = [f"some plain words {i}" for i in range(199)] + ["someone wrote grobnik"] + ["you grobnik there"] * 20
    assert "grobnik" in toxicity.toxic_words(texts, np.arange(220) >= 200)


def test_held_out_languages(spark, tables):
    found = queries.languages(spark, tables).filter("held_out").join(queries.read(spark, tables, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_models_without_labels(spark, docs, empty):
    model = toxicity.train_toxicity_model(empty.selectExpr("text", "1 as toxic"))
    assert {r.score < 0.01 for r in toxicity.score_toxicity(docs, model).collect()} == {True}
    model = language_id.train_language_model(empty)
    assert {(r.lang_pred, r.score, r.rejected) for r in language_id.identify_language(docs, model).collect()} == {("und", 0.0, True)}
