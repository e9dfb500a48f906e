"""Compare every query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from paysieve.queries import (
    cleaning,
    deliveries,
    features,
    graph,
    imbalance,
    profiling,
    streams,
    updates,
)
from tests.support import assert_matches_sql

EQUIVALENT_SQL = {
    deliveries.csv_discover: deliveries.CSV_FILES_SQL,
    deliveries.csv_scan: deliveries.TEXT_FIELDS_SQL,
    deliveries.clean_headers: deliveries.HEADER_FIELDS_SQL,
    deliveries.csv_rejected_lines: deliveries.REJECTED_LINES_SQL,
    deliveries.infer_types: deliveries.INFERRED_TYPES_SQL,
    profiling.table_profile: profiling.TABLE_PROFILE_SQL,
    profiling.null_counts: profiling.NULL_COUNTS_SQL,
    profiling.distinct_counts: profiling.DISTINCT_COUNTS_SQL,
    profiling.feed_drift_report: profiling.FEED_DRIFT_SQL,
    imbalance.class_distribution: imbalance.CLASS_DISTRIBUTION_SQL,
    imbalance.imbalance_ratio: imbalance.IMBALANCE_RATIO_SQL,
    imbalance.balance_comparison: imbalance.BALANCE_COMPARISON_SQL,
    imbalance.split_sizes: imbalance.SPLIT_SIZES_SQL,
    imbalance.imbalance_by_segment: imbalance.IMBALANCE_BY_SEGMENT_SQL,
    imbalance.imbalance_by_step: imbalance.IMBALANCE_BY_STEP_SQL,
    imbalance.amount_profile_by_class: imbalance.AMOUNT_PROFILE_SQL,
    cleaning.cast_label: cleaning.CAST_LABEL_SQL,
    cleaning.drop_null_labels: cleaning.LABELLED_PAYMENTS_SQL,
    cleaning.clean_labels: cleaning.CLEAN_LABELS_SQL,
    cleaning.drop_constant_columns: cleaning.CONSTANT_COLUMNS_SQL,
    cleaning.fill_values: cleaning.FILL_VALUES_SQL,
    cleaning.impute_mode: cleaning.MODE_IMPUTATION_SQL,
    cleaning.impute_median: cleaning.MEDIAN_IMPUTATION_SQL,
    features.label_vocabulary: features.VOCABULARY_SQL,
    features.label_encode: features.CATEGORY_CODES_SQL,
    features.encode_identifiers: features.IDENTIFIER_CODES_SQL,
    features.scaler_stats: features.SCALER_STATS_SQL,
    features.standard_scale: features.Z_SCORES_SQL,
    features.encode_and_scale: features.ENCODED_PAYMENTS_SQL,
    features.inverse_transform: features.DECODED_FEATURES_SQL,
    features.feature_matrix: features.FEATURE_MATRIX_SQL,
    features.prepare_wide_features: features.WIDE_FEATURES_SQL,
    updates.upsert_feed: updates.MERGED_PAYMENTS_SQL,
    updates.merge_late_labels: updates.RELABELLED_PAYMENTS_SQL,
    updates.refresh_feature_matrix: updates.REFRESHED_FEATURES_SQL,
    updates.refit_vocabulary: updates.RECODING_SQL,
    updates.refit_scaler: updates.DAILY_SCALERS_SQL,
    updates.transform_new_payments: updates.NEW_PAYMENT_FEATURES_SQL,
    graph.graph_export: graph.EDGES_SQL,
    graph.refresh_graph: graph.EDGE_CHANGES_SQL,
    graph.graph_node_stats: graph.NODE_STATS_SQL,
    graph.graph_features: graph.FEATURES_BEFORE_DAY_SQL,
    graph.merchant_similarity: graph.SIMILAR_MERCHANTS_SQL,
    graph.fraud_rings: graph.FRAUD_RINGS_SQL,
    streams.stream_stage_feed: streams.CURRENT_PAYMENTS_SQL,
    streams.stream_class_balance: streams.DAILY_CLASS_BALANCE_SQL,
    streams.stream_null_counts: streams.DAILY_MISSING_CELLS_SQL,
    streams.stream_amount_drift: streams.AMOUNT_DRIFT_SQL,
    streams.stream_unseen_values: streams.UNSEEN_VALUES_SQL,
    streams.stream_transform: streams.MESSAGE_FEATURES_SQL,
    streams.stream_label_join: streams.LABELLED_MESSAGES_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", EQUIVALENT_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, EQUIVALENT_SQL[query])


@parametrize_queries
def test_query_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EQUIVALENT_SQL[query])
