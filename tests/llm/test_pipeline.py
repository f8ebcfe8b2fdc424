"""The corpus pipeline on a small invented table."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    good, passage = [text() for _ in range(6)], text()
    # The password is made up for the test.
    rows = [*enumerate(good), (10, good[0]), (0, good[0]), (11, "too short"), (12, None), (13, f"{good[5]} {passage} {text()}"),
            (14, f"{text()} password=0123456789abcdef {text()}")]
    short = text().split()[:55]  # with another word in the middle, 46 of 56 shingles are common: 82 per cent
    rows += [(20, " ".join(short)), (21, " ".join([*short[:27], "other", *short[28:]]))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 14, 20]
    assert "[secret]" in found[14].text and found[14].n_chars == len(found[14].text)
    assert all(r.pieces for r in found.values())
