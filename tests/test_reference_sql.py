"""Queries compared with their reference SQL (DuckDB over the same tables) at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from tablewright.jobs import checks, modelling, profiling, reduction, roles
from tests.sqlcheck import assert_same_rows, duckdb_rows

CASES = [
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.profile_merge, profiling.PROFILE_MERGE_SQL),
    (profiling.capped_category_counts, profiling.CAPPED_CATEGORY_COUNTS_SQL),
    (checks.expect_row_count, checks.EXPECT_ROW_COUNT_SQL),
    (checks.expect_row_count_rule, checks.EXPECT_ROW_COUNT_RULE_SQL),
    (checks.assert_non_null, checks.ASSERT_NON_NULL_SQL),
    (checks.filter_any_null, checks.FILTER_ANY_NULL_SQL),
    (modelling.standard_scale, modelling.STANDARD_SCALE_SQL),
    (modelling.one_hot_encode, modelling.ONE_HOT_ENCODE_SQL),
    (roles.detect_id_by_name, roles.DETECT_ID_BY_NAME_SQL),
    (reduction.top_k_categories, reduction.TOP_K_CATEGORIES_SQL),
    (reduction.classify_text_cardinality, reduction.CLASSIFY_TEXT_CARDINALITY_SQL),
    (reduction.bucket_rare_categories, reduction.BUCKET_RARE_CATEGORIES_SQL),
    (reduction.drop_near_constant_text, reduction.DROP_NEAR_CONSTANT_TEXT_SQL),
    (reduction.downcast_integers, reduction.DOWNCAST_INTEGERS_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.distinct_profile, profiling.DISTINCT_PROFILE_SQL),
    (profiling.modal_frequency, profiling.MODAL_FREQUENCY_SQL),
    (roles.infer_feature_roles, roles.INFER_FEATURE_ROLES_SQL),
    (reduction.reduce_features_parquet, reduction.REDUCE_FEATURES_PARQUET_SQL),
    (profiling.parquet_scan, profiling.PARQUET_SCAN_SQL),
    (profiling.filter_non_null, profiling.FILTER_NON_NULL_SQL),
    (profiling.sort_rows, profiling.SORT_ROWS_SQL),
    (checks.filter_predicate, checks.FILTER_PREDICATE_SQL),
    (roles.detect_constant, roles.DETECT_CONSTANT_SQL),
    (roles.detect_id_by_uniqueness, roles.DETECT_ID_BY_UNIQUENESS_SQL),
    (roles.numeric_as_categorical, roles.NUMERIC_AS_CATEGORICAL_SQL),
    (roles.split_cardinality, roles.SPLIT_CARDINALITY_SQL),
    (roles.detect_continuous, roles.DETECT_CONTINUOUS_SQL),
    (roles.feature_lists, roles.FEATURE_LISTS_SQL),
    (roles.select_model_features, roles.SELECT_MODEL_FEATURES_SQL),
    (roles.feature_summary_with_constants, roles.FEATURE_SUMMARY_WITH_CONSTANTS_SQL),
    (profiling.numeric_range, profiling.NUMERIC_RANGE_SQL),
    (profiling.profile_table, profiling.PROFILE_TABLE_SQL),
    (profiling.select_by_type, profiling.SELECT_BY_TYPE_SQL),
    (reduction.drop_mostly_missing, reduction.DROP_MOSTLY_MISSING_SQL),
    (reduction.drop_near_constant, reduction.DROP_NEAR_CONSTANT_SQL),
    (reduction.downcast_unsigned, reduction.DOWNCAST_UNSIGNED_SQL),
    (reduction.downcast_floats, reduction.DOWNCAST_FLOATS_SQL),
    (reduction.normalize_types, reduction.NORMALIZE_TYPES_SQL),
    (reduction.encode_categories, reduction.ENCODE_CATEGORIES_SQL),
    (roles.split_target, roles.SPLIT_TARGET_SQL),
    (roles.infer_event_roles, roles.INFER_EVENT_ROLES_SQL),
    (reduction.reduce_event_log, reduction.REDUCE_EVENT_LOG_SQL),
    (reduction.reduction_report, reduction.REDUCTION_REPORT_SQL),
    (reduction.reduction_plan, reduction.REDUCTION_PLAN_SQL),
    (modelling.assemble_features, modelling.ASSEMBLE_FEATURES_SQL),
    (reduction.apply_plan_new_data, reduction.APPLY_PLAN_NEW_DATA_SQL),
    (checks.checked_click_events, checks.CHECKED_CLICK_EVENTS_SQL),
    (reduction.size_estimate, reduction.SIZE_ESTIMATE_SQL),
    (reduction.roles_of_reduced, reduction.ROLES_OF_REDUCED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    df = job(spark, tables_dir)
    names, want = duckdb_rows(tables_dir, sql)
    assert_same_rows(df.collect(), df.columns, want, tol=1e-9)
