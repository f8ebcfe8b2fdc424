"""The composite rating job on two text columns."""

from pyspark.sql import functions as F

from starcast.plans import composite
from starcast.plans.reviews import current_reviews_view


def constant_model():
    """Made-up second model that always answers '3 stars'."""

    def predict(texts):
        return ["3 stars" for _ in texts]

    return predict


def test_two_text_columns_end_to_end(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    cur = current_reviews_view(spark, tables, ["summary", "text", "score"])
    prepared = composite.prepare_texts(cur, ["summary", "text"], "score", "review_id", min_tokens=1)
    cols = set(prepared.columns)
    assert {"summary_tokens", "summary_tokens_clean", "summary_tokens_stemmed", "text_tokens_stemmed"} <= cols
    model, scored = composite.train_and_score(prepared, ["summary", "text"], "score", "review_id",
                                              imbalance_threshold=1e9)
    path = str(tmp_path / "scored")
    scored.select("review_id", "score", "summary", "text", "prediction", "confidence").write.parquet(path)
    scored = spark.read.parquet(path)
    rows = scored.collect()
    assert rows and all(0 < r.confidence <= 1 for r in rows)
    final = composite.relabel_low_confidence(scored, ["summary", "text"], constant_model, "classifier")
    out = final.collect()
    assert len(out) == len(rows)
    assert all(r.final_prediction == (r.ml_prediction if r.route == "high" else 3) for r in out)
    assert final.filter(F.col("route") == "low").select("text_col").first()[0].startswith("summary:\n")
