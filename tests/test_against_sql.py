"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from starcast.plans import reviews, scoring, text, training
from starcast.plans.oracle import oracle_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same_rows

JOBS = {
    "current_reviews": reviews.current_reviews,
    "clean_reviews": reviews.clean_reviews,
    "cast_score": reviews.cast_score_job,
    "drop_columns": reviews.drop_columns_job,
    "null_profile": reviews.null_profile_job,
    "dedup_rows": reviews.dedup_rows_job,
    "preview": reviews.preview_job,
    "trim_text": text.trim_text,
    "helpfulness_validation": reviews.helpfulness_validation,
    "duplicate_text_groups": reviews.duplicate_text_groups,
    "late_arrival_report": reviews.late_arrival_report,
    "label_distribution_by_month": reviews.label_distribution_by_month,
    "product_label_counts": reviews.product_label_counts,
    "top_reviewers": reviews.top_reviewers,
    "prediction_confidence": scoring.prediction_confidence,
    "confidence_split": scoring.confidence_split,
    "routing_counts": scoring.routing_counts,
    "latest_scores_per_review": scoring.latest_scores_per_review,
    "run_agreement": scoring.run_agreement,
    "confidence_drift_by_month": scoring.confidence_drift_by_month,
    "parse_classifier_label": scoring.parse_classifier_label_job,
    "parse_generator_answer": scoring.parse_generator_answer_job,
    "answer_parse_report": scoring.answer_parse_report,
    "cascade_with_classifier": scoring.cascade_with_classifier,
    "cascade_with_generator": scoring.cascade_with_generator,
    "merge_predictions": scoring.merge_predictions,
    "classification_report": scoring.classification_report,
    "per_class_metrics": scoring.per_class_metrics,
    "per_class_accuracy": scoring.per_class_accuracy,
    "confusion_matrix": scoring.confusion_matrix,
    "product_cascade_accuracy": scoring.product_cascade_accuracy,
    "threshold_sweep": scoring.threshold_sweep,
    "train_test_split": training.train_test_split,
    "class_counts": training.class_counts,
    "imbalance_ratio": training.imbalance_ratio,
    "majority_class_baseline": training.majority_class_baseline,
    "undersample": training.undersample,
    "undersample_threshold_5": training.undersample_threshold_5,
    "classification_report_first_stage": scoring.classification_report_first_stage,
    "confusion_matrix_first_stage": scoring.confusion_matrix_first_stage,
    "token_length_stats": text.token_length_stats,
    "min_token_filter": text.min_token_filter_job,
    "tokenize": text.tokenize_job,
    "combine_text_columns": text.combine_text_columns_job,
    "score_row_validation": scoring.score_row_validation,
    "cascade_comparison_report": scoring.cascade_comparison_report,
    "calibrated_cascade": scoring.calibrated_cascade,
    "confidence_calibration": scoring.confidence_calibration,
    "split_leakage": training.split_leakage,
    "confident_disagreements": scoring.confident_disagreements,
}

SQL = oracle_queries()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, name, tables):
    tables_dir = os.path.join(data_root, tables)
    got = rows_of_spark(JOBS[name](spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), SQL[name])
    assert same_rows(got, want), diff(got, want)
