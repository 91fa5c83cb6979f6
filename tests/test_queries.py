"""Catalog queries compared row for row with SQL stated over the same tables."""

import os

import pytest
from oracle import compare

from flowtide.catalog import detection, layers, learning, profiles, traffic

CASES = {
    "discover_capture_files": (layers.discover_capture_files, layers.DISCOVER_CAPTURE_FILES_SQL),
    "gate_small_files": (layers.gate_small_files, layers.GATE_SMALL_FILES_SQL),
    "header_signatures": (layers.header_signatures, layers.HEADER_SIGNATURES_SQL),
    "label_dictionary": (layers.label_dictionary, layers.LABEL_DICTIONARY_SQL),
    "build_gold": (layers.build_gold, layers.BUILD_GOLD_SQL),
    "list_partitions": (layers.list_partitions, layers.LIST_PARTITIONS_SQL),
    "quarantine_bad_values": (layers.quarantine_bad_values, layers.QUARANTINE_BAD_VALUES_SQL),
    "capture_day_check": (layers.capture_day_check, layers.CAPTURE_DAY_CHECK_SQL),
    "daily_quality_report": (layers.daily_quality_report, layers.DAILY_QUALITY_REPORT_SQL),
    "filter_finite_audit": (profiles.filter_finite_audit, profiles.FILTER_FINITE_AUDIT_SQL),
    "describe_columns": (profiles.describe_columns, profiles.DESCRIBE_COLUMNS_SQL),
    "null_counts": (profiles.null_counts, profiles.NULL_COUNTS_SQL),
    "nonfinite_counts": (profiles.nonfinite_counts, profiles.NONFINITE_COUNTS_SQL),
    "box_summary": (profiles.box_summary, profiles.BOX_SUMMARY_SQL),
    "outlier_rows": (profiles.outlier_rows, profiles.OUTLIER_ROWS_SQL),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    "target_correlation": (profiles.target_correlation, profiles.TARGET_CORRELATION_SQL),
    "count_by_weekday": (traffic.count_by_weekday, traffic.COUNT_BY_WEEKDAY_SQL),
    "count_by_weekday_label": (traffic.count_by_weekday_label, traffic.COUNT_BY_WEEKDAY_LABEL_SQL),
    "top_protocol_by_weekday": (traffic.top_protocol_by_weekday, traffic.TOP_PROTOCOL_BY_WEEKDAY_SQL),
    "attack_episodes": (traffic.attack_episodes, traffic.ATTACK_EPISODES_SQL),
    "attack_day": (traffic.attack_day, traffic.ATTACK_DAY_SQL),
    "top_labels": (traffic.top_labels, traffic.TOP_LABELS_SQL),
    "label_pivot": (traffic.label_pivot, traffic.LABEL_PIVOT_SQL),
    "stacked_label_counts": (traffic.stacked_label_counts, traffic.STACKED_LABEL_COUNTS_SQL),
    "attack_share_by_day": (traffic.attack_share_by_day, traffic.ATTACK_SHARE_BY_DAY_SQL),
    "traffic_by_day_protocol_label": (traffic.traffic_by_day_protocol_label,
                                      traffic.TRAFFIC_BY_DAY_PROTOCOL_LABEL_SQL),
    "split_sizes": (learning.split_sizes, learning.SPLIT_SIZES_SQL),
    "split_class_balance": (learning.split_class_balance, learning.SPLIT_CLASS_BALANCE_SQL),
    "reindex_classes": (learning.reindex_classes, learning.REINDEX_CLASSES_SQL),
    "assemble_features": (learning.assemble_features, learning.ASSEMBLE_FEATURES_SQL),
    "per_class_metrics": (learning.per_class_metrics, learning.PER_CLASS_METRICS_SQL),
    "weighted_f1": (learning.weighted_f1, learning.WEIGHTED_F1_SQL),
    "holdout_leakage": (learning.holdout_leakage, learning.HOLDOUT_LEAKAGE_SQL),
    "class_count": (learning.class_count, learning.CLASS_COUNT_SQL),
    "parse_incoming_flows": (detection.parse_incoming_flows, detection.PARSE_INCOMING_FLOWS_SQL),
    "incoming_file_report": (detection.incoming_file_report, detection.INCOMING_FILE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    query, sql = CASES[name]
    assert compare(query(spark, root), root, sql) == []


@pytest.mark.parametrize("name", ["top_protocol_by_weekday", "gate_small_files", "build_gold",
                                  "box_summary"])
def test_query_matches_sql_on_the_smallest_tables(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    query, sql = CASES[name]
    assert compare(query(spark, root), root, sql) == []
