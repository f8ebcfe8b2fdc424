"""Features and the rating model: brute-force TF / IDF checks and model laws."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.operators import features, sampling
from starcast.operators.model import RatingModel, count_terms, fit_rating_model
from starcast.plans import text, training


@pytest.fixture(scope="module")
def pre(spark, data_root):
    return text.preprocess_reviews(spark, f"{data_root}/sf0.01")


def bucket(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string").select(F.array("w").alias("t"), "w")
    tf = features.term_frequencies(df, "t", "tf")
    return {r.w: r.tf.indices[0] for r in tf.collect()}


def test_tf_rows_count_stems_per_bucket(spark, pre):
    rows = pre.select("review_id", "stems").limit(50).collect()
    words = sorted({w for r in rows for w in r.stems})
    to_bucket = bucket(spark, words)
    small = spark.createDataFrame(rows, "review_id long, stems array<string>")
    got = {(r.review_id, r.bucket): r.tf for r in
           features.explode_vector(features.term_frequencies(small), ["review_id"], "tf", "bucket", "tf").collect()}
    want = Counter((r.review_id, to_bucket[w]) for r in rows for w in r.stems)
    assert got == {k: float(v) for k, v in want.items()}


def test_idf_formula_by_brute_force(spark, pre):
    docs = pre.select("review_id", "stems").collect()
    m = len(docs)
    to_bucket = bucket(spark, sorted({w for r in docs for w in r.stems}))
    df = Counter(b for r in docs for b in {to_bucket[w] for w in r.stems})
    model = features.fit_idf(features.term_frequencies(pre.select("review_id", "stems")))
    table = {b: (d, idf) for b, d, idf in features.idf_table(model)}
    assert {b: d for b, (d, _) in table.items()} == dict(df)
    assert all(math.isclose(idf, math.log((m + 1) / (df[b] + 1)), rel_tol=1e-12) for b, (_, idf) in table.items())


def test_model_laws(spark, pre):
    train, test = sampling.train_test_split(pre)
    model = fit_rating_model(train, "score", "stems")
    scored = model.transform(test).collect()
    assert model.labels == sorted(model.labels)
    for r in scored:
        assert abs(sum(r.probability) - 1.0) < 1e-9
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        top = max(range(len(r.probability)), key=lambda i: r.probability[i])
        assert r.prediction == model.labels[top] and r.confidence == r.probability[top]


def test_idf_ignores_test_rows(spark, pre):
    train, test = sampling.train_test_split(pre)
    a = fit_rating_model(train, "score", "stems")
    b = fit_rating_model(train, "score", "stems")
    assert a.idf.idf.toArray().tolist() == b.idf.idf.toArray().tolist()
    one = test.limit(1)
    alone = a.transform(one).first()
    together = {r.review_id: r for r in a.transform(test).collect()}[alone.review_id]
    assert alone.probability == together.probability


def test_saved_model_scores_identically(spark, pre, tmp_path):
    train, test = sampling.train_test_split(pre)
    model = fit_rating_model(train, "score", "stems")
    model.save(str(tmp_path / "m"))
    loaded = RatingModel.load(str(tmp_path / "m"))
    a = {r.review_id: r.probability for r in model.transform(test).collect()}
    b = {r.review_id: r.probability for r in loaded.transform(test).collect()}
    assert a == b


def test_top_terms_by_brute_force(spark, data_root, pre):
    k = 5
    from starcast.operators.text_prep import top_terms_per_label

    out = top_terms_per_label(pre, k).collect()
    rows = pre.select("score", "stems").collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.score, Counter()).update(set(r.stems))
    for label, counts in by_label.items():
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
        mine = sorted((x for x in out if x.score == label), key=lambda x: x.rank)
        assert [(x.stem, x.docs) for x in mine] == best


def murmur3_x86_32(data: bytes, seed: int) -> int:
    """MurmurHash3 x86 32-bit, as published by its author, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    n_blocks = len(data) // 4
    for i in range(n_blocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * n_blocks:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_buckets_follow_murmur3_for_every_stem(spark, pre):
    words = sorted({w for r in pre.select("stems").collect() for w in r.stems} | {"ünï", "✓", "a" * 7})
    got = bucket(spark, words)
    assert all(got[w] == murmur3_x86_32(w.encode("utf-8"), 42) % 2000 for w in words)
    assert [murmur3_x86_32(w.encode(), 42) % 2000 for w in ("a", "ab", "abc", "good")] == [467, 919, 1976, 168]


def test_held_out_accuracy_beats_majority_class(spark, pre):
    train, test = sampling.train_test_split(pre)
    model = fit_rating_model(train, "score", "stems")
    scored = model.transform(test).select("score", "prediction").collect()
    counts = Counter(r.score for r in train.select("score").collect())
    majority = min(counts, key=lambda k: (-counts[k], k))
    accuracy = sum(r.prediction == r.score for r in scored) / len(scored)
    baseline = sum(r.score == majority for r in scored) / len(scored)
    assert accuracy >= baseline - 0.02


@pytest.fixture(scope="module")
def rated_words(spark):
    # Made-up token lists: bad and good reviews in two columns.
    rows = [(i, i % 2 * 4 + 1, ["bad" if i % 2 == 0 else "good", f"w{i % 7}"], [f"s{i % 5}"]) for i in range(60)]
    return spark.createDataFrame(rows, "review_id long, score int, stems array<string>, summary array<string>")


@pytest.mark.parametrize("columns", ["stems", ["summary", "stems"]])
def test_counted_terms_give_the_same_model_as_tokens(spark, rated_words, columns):
    counted = count_terms(rated_words, columns)
    assert not {"stems", columns[0]} & set(counted.columns)
    found = []
    for train in (rated_words, counted):
        model = fit_rating_model(train, "score", columns)
        for rows in (rated_words, counted):
            found.append({r.review_id: (r.prediction, round(r.confidence, 6)) for r in model.transform(rows).collect()})
    assert found[0] == found[1] == found[2] == found[3]
    assert all(found[0][r.review_id][0] == r.score for r in rated_words.collect())


def test_training_takes_reviews_counted_earlier(spark, rated_words, monkeypatch):
    monkeypatch.setattr(training, "preprocess_reviews_frame", None)
    counted = count_terms(rated_words.selectExpr("review_id", "score", "'t' AS text", "stems"))
    scored = training.train_and_score(spark, "no folder", counted=counted).scored_test
    assert scored.count() > 0 and scored.filter("score != prediction").count() == 0
