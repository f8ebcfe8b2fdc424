"""Physical plans: Python only where needed, filters and pruning at the scan."""

from starcast.plans import reviews, scoring, text


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_preprocessing_uses_arrow_batches_and_filters_before_the_shuffle(spark, data_root):
    p = plan(text.preprocess_reviews_frame(spark, f"{data_root}/sf0.01"))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    assert "regexp_extract_all" in scan or "DataFilters: [atleastnnonnulls" in scan
    lines = p.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(score" in line)
    assert any("size(" in line for line in lines[exchange:])


def test_narrow_reports_read_only_their_columns(spark, data_root):
    p = plan(reviews.product_label_counts(spark, f"{data_root}/sf0.01"))
    schema = next(line for line in p.splitlines() if "ReadSchema" in line or "FileScan parquet" in line)
    assert "text" not in schema and "summary" not in schema


def test_run_cascade_filters_the_run_at_the_scan(spark, data_root):
    p = plan(scoring.cascade_frame(spark, f"{data_root}/sf0.01", "classifier"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,102)]" in p


def test_current_reviews_take_one_shuffle(spark, data_root):
    p = plan(reviews.current_reviews_view(spark, f"{data_root}/sf0.01"))
    assert "REPARTITION_BY_COL" not in p
    lines = p.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    for i in exchanges:
        assert any("partial_" in line for line in lines[i + 1:i + 4])


def test_cascade_comparison_reads_each_input_once(spark, data_root):
    p = plan(scoring.cascade_comparison_report(spark, f"{data_root}/sf0.01"))
    # Scores, runs, the feed, and the answer log once per second model.
    assert p.count("FileScan parquet") == 5


def test_hot_review_collapses_to_one_row(spark):
    # Made-up feed: one review delivered 5,000 times as exact copies plus one correction.
    copies = spark.range(5000).selectExpr("7L AS review_id", "'old' AS text",
                                          "timestamp'2024-01-01 00:00:00' AS loaded_at")
    fix = spark.createDataFrame([(7, "new")], "review_id long, text string").selectExpr(
        "review_id", "text", "timestamp'2024-02-01 00:00:00' AS loaded_at")
    from starcast.operators.versions import current_versions

    rows = current_versions(copies.unionByName(fix).repartition(16)).collect()
    assert [(r.review_id, r.text, r.versions) for r in rows] == [(7, "new", 2)]


def test_only_what_is_written_gets_stemmed(spark, data_root):
    rows = text.preprocess_reviews_frame(spark, f"{data_root}/sf0.01")
    assert "ArrowEvalPython" not in plan(rows.select("review_id", "score"))
