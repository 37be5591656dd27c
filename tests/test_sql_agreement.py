"""Every job with a SQL statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from fraudlens.plans import accounts, monitoring, preparation, profiling, rule_evaluation, streams, tree_job

CASES = {
    "row_count": (profiling.row_count, profiling.ROW_COUNT_SQL),
    "has_missing": (profiling.has_missing, profiling.HAS_MISSING_SQL),
    "non_null_counts": (profiling.non_null_counts, profiling.NON_NULL_COUNTS_SQL),
    "column_quality_profile": (profiling.column_quality_profile, profiling.COLUMN_QUALITY_PROFILE_SQL),
    "category_counts": (profiling.category_counts, profiling.CATEGORY_COUNTS_SQL),
    "label_category_counts": (profiling.label_category_counts, profiling.LABEL_CATEGORY_COUNTS_SQL),
    "positive_category_counts": (profiling.positive_category_counts, profiling.POSITIVE_CATEGORY_COUNTS_SQL),
    "positive_rate": (profiling.positive_rate, profiling.POSITIVE_RATE_SQL),
    "preview": (profiling.preview, profiling.PREVIEW_SQL),
    "value_counts": (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    "filter_positive": (profiling.filter_positive, profiling.FILTER_POSITIVE_SQL),
    "drop_columns": (profiling.drop_columns, profiling.DROP_COLUMNS_SQL),
    "rename_label": (profiling.rename_label, profiling.RENAME_LABEL_SQL),
    "select_features_label": (profiling.select_features_label, profiling.SELECT_FEATURES_LABEL_SQL),
    "transaction_profile_report": (profiling.transaction_profile_report, profiling.TRANSACTION_PROFILE_REPORT_SQL),
    "fraud_type_ranking": (profiling.fraud_type_ranking, profiling.FRAUD_TYPE_RANKING_SQL),
    "late_arrival_profile": (profiling.late_arrival_profile, profiling.LATE_ARRIVAL_PROFILE_SQL),
    "unseen_categories": (profiling.unseen_categories, profiling.UNSEEN_CATEGORIES_SQL),
    "confusion_counts": (rule_evaluation.confusion_counts, rule_evaluation.CONFUSION_COUNTS_SQL),
    "confusion_matrix": (rule_evaluation.confusion_matrix, rule_evaluation.CONFUSION_MATRIX_SQL),
    "accuracy": (rule_evaluation.accuracy, rule_evaluation.ACCURACY_SQL),
    "precision": (rule_evaluation.precision, rule_evaluation.PRECISION_SQL),
    "recall": (rule_evaluation.recall, rule_evaluation.RECALL_SQL),
    "specificity": (rule_evaluation.specificity, rule_evaluation.SPECIFICITY_SQL),
    "roc_point": (rule_evaluation.roc_point, rule_evaluation.ROC_POINT_SQL),
    "metrics_by_model": (rule_evaluation.metrics_by_model, rule_evaluation.METRICS_BY_MODEL_SQL),
    "flagged_rule_evaluation": (rule_evaluation.flagged_rule_evaluation, rule_evaluation.FLAGGED_RULE_EVALUATION_SQL),
    "majority_vote": (rule_evaluation.majority_vote, rule_evaluation.MAJORITY_VOTE_SQL),
    "rule_member_vote": (rule_evaluation.rule_member_vote, rule_evaluation.RULE_MEMBER_VOTE_SQL),
    "encode_alphabetical": (preparation.encode_alphabetical, preparation.ENCODE_ALPHABETICAL_SQL),
    "encode_by_frequency": (preparation.encode_by_frequency, preparation.ENCODE_BY_FREQUENCY_SQL),
    "assemble_features": (preparation.assemble_features, preparation.ASSEMBLE_FEATURES_SQL),
    "random_split": (preparation.random_split, preparation.RANDOM_SPLIT_SQL),
    "exact_split": (preparation.exact_split, preparation.EXACT_SPLIT_SQL),
    "class_weights": (preparation.class_weights, preparation.CLASS_WEIGHTS_SQL),
    "with_class_weights": (preparation.with_class_weights, preparation.WITH_CLASS_WEIGHTS_SQL),
    "split_class_counts": (preparation.split_class_counts, preparation.SPLIT_CLASS_COUNTS_SQL),
    "class_distribution": (tree_job.class_distribution, tree_job.CLASS_DISTRIBUTION_SQL),
    "fraud_receiving_accounts": (monitoring.fraud_receiving_accounts, monitoring.FRAUD_RECEIVING_ACCOUNTS_SQL),
    "account_history_features": (accounts.account_history_features, accounts.ACCOUNT_HISTORY_FEATURES_SQL),
    "stream_fraud_monitor": (streams.stream_fraud_monitor, streams.STREAM_FRAUD_MONITOR_SQL),
    "stream_type_label_counts": (streams.stream_type_label_counts, streams.STREAM_TYPE_LABEL_COUNTS_SQL),
    "stream_arrival_monitor": (streams.stream_arrival_monitor, streams.STREAM_ARRIVAL_MONITOR_SQL),
    "stream_flag_alerts": (streams.stream_flag_alerts, streams.STREAM_FLAG_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql)
