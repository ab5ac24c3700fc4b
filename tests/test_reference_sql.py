"""Spark jobs against their reference SQL on the sf0.01 tables and on the odd-rows copy."""

import os

import pytest

from ledgerlens.plans import customers, models, reports, scoring
from ledgerlens.plans import features as jobs
from ledgerlens.plans import reference_sql as sql

from .compare import assert_same_rows, duckdb_result

PAIRS = [
    ("clean_invoice_lines", jobs.clean_invoice_lines, sql.CLEAN_INVOICE_LINES_SQL, False),
    ("quarantine_invoice_lines", jobs.quarantine_invoice_lines, sql.QUARANTINE_INVOICE_LINES_SQL, False),
    ("parse_invoice_dates", jobs.parse_invoice_dates, sql.PARSE_INVOICE_DATES_SQL, False),
    ("split_by_cutoff", jobs.split_by_cutoff, sql.SPLIT_BY_CUTOFF_SQL, False),
    ("trailing_window_lines", jobs.trailing_window_lines, sql.TRAILING_WINDOW_LINES_SQL, False),
    ("time_anchors", jobs.time_anchors, sql.TIME_ANCHORS_SQL, False),
    ("purchase_gaps", jobs.purchase_gaps, sql.PURCHASE_GAPS_SQL, False),
    ("invoice_gaps", jobs.invoice_gaps, sql.INVOICE_GAPS_SQL, False),
    ("period_summary", jobs.period_summary, sql.PERIOD_SUMMARY_SQL, False),
    ("export_customer_features", jobs.customer_feature_table, sql.EXPORT_CUSTOMER_FEATURES_SQL, False),
    ("calibration_only_features", jobs.calibration_only_features, sql.CALIBRATION_ONLY_FEATURES_SQL, False),
    ("customer_recency", jobs.customer_recency, sql.CUSTOMER_RECENCY_SQL, False),
    ("customer_frequency", jobs.customer_frequency, sql.CUSTOMER_FREQUENCY_SQL, False),
    ("customer_monetary", jobs.customer_monetary, sql.CUSTOMER_MONETARY_SQL, False),
    ("avg_order_value", jobs.avg_order_value, sql.AVG_ORDER_VALUE_SQL, False),
    ("customer_age_days", jobs.customer_age_days, sql.CUSTOMER_AGE_DAYS_SQL, False),
    ("order_per_day", jobs.order_per_day, sql.ORDER_PER_DAY_SQL, False),
    ("heuristic_clv", jobs.heuristic_clv, sql.HEURISTIC_CLV_SQL, False),
    ("projected_clv", jobs.projected_clv, sql.PROJECTED_CLV_SQL, False),
    ("mean_purchase_gap", jobs.mean_purchase_gap, sql.MEAN_PURCHASE_GAP_SQL, False),
    ("recent_frequency", jobs.recent_frequency, sql.RECENT_FREQUENCY_SQL, False),
    ("recent_monetary", jobs.recent_monetary, sql.RECENT_MONETARY_SQL, False),
    ("feature_preview", jobs.feature_preview, sql.FEATURE_PREVIEW_SQL, True),
    ("top_projected_customers", jobs.top_projected_customers, sql.TOP_PROJECTED_CUSTOMERS_SQL, True),
    ("build_holdout_training_set", jobs.build_holdout_training_set, sql.BUILD_HOLDOUT_TRAINING_SET_SQL, False),
    (
        "holdout_training_set_with_zeros",
        jobs.holdout_training_set_with_zeros,
        sql.HOLDOUT_TRAINING_SET_WITH_ZEROS_SQL,
        False,
    ),
    ("population_rates", jobs.population_rates, sql.POPULATION_RATES_SQL, False),
    ("first_purchase", jobs.first_purchase, sql.FIRST_PURCHASE_SQL, False),
    ("holdout_value", jobs.holdout_value, sql.HOLDOUT_VALUE_SQL, False),
    ("mean_invoice_gap", jobs.mean_invoice_gap, sql.MEAN_INVOICE_GAP_SQL, False),
    ("train_test_split_customers", models.train_test_split_customers, sql.TRAIN_TEST_SPLIT_CUSTOMERS_SQL, False),
    ("impute_mean_gap", models.impute_mean_gap, sql.IMPUTE_MEAN_GAP_SQL, False),
    ("standardize_features", models.standardize_features, sql.STANDARDIZE_FEATURES_SQL, False),
    ("resolve_what_if_entries", scoring.resolve_what_if_entries, sql.RESOLVE_WHAT_IF_ENTRIES_SQL, False),
    ("top_predicted_customers", reports.top_predicted_customers, sql.TOP_PREDICTED_CUSTOMERS_SQL, False),
    ("format_predicted_value", reports.format_predicted_value, sql.FORMAT_PREDICTED_VALUE_SQL, False),
    ("predicted_value_histogram", reports.predicted_value_histogram, sql.PREDICTED_VALUE_HISTOGRAM_SQL, False),
    ("predicted_value_density", reports.predicted_value_density, sql.PREDICTED_VALUE_DENSITY_SQL, False),
    ("value_vs_recency", reports.value_vs_recency, sql.VALUE_VS_RECENCY_SQL, False),
    ("export_prediction_summary", reports.export_prediction_summary, sql.EXPORT_PREDICTION_SUMMARY_SQL, False),
    ("export_predictions_csv", reports.export_predictions_csv, sql.EXPORT_PREDICTIONS_CSV_SQL, False),
    ("numeric_summary_invoice_lines", reports.numeric_summary_invoice_lines, sql.NUMERIC_SUMMARY_INVOICE_LINES_SQL, False),
    ("column_profile_invoice_lines", reports.column_profile_invoice_lines, sql.COLUMN_PROFILE_INVOICE_LINES_SQL, False),
    (
        "column_profile_customer_features",
        reports.column_profile_customer_features,
        sql.COLUMN_PROFILE_CUSTOMER_FEATURES_SQL,
        False,
    ),
    ("lines_per_country", reports.lines_per_country, sql.LINES_PER_COUNTRY_SQL, True),
    ("lines_per_invoice", reports.lines_per_invoice, sql.LINES_PER_INVOICE_SQL, True),
    ("feature_correlation_matrix", reports.feature_correlation_matrix, sql.FEATURE_CORRELATION_MATRIX_SQL, False),
    ("rfm_segments", customers.rfm_segments, sql.RFM_SEGMENTS_SQL, False),
    ("cohort_value_curves", customers.cohort_value_curves, sql.COHORT_VALUE_CURVES_SQL, False),
    ("entry_product_value", customers.entry_product_value, sql.ENTRY_PRODUCT_VALUE_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,query,ordered", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, tables, name, job, query, ordered):
    got = job(spark, tables).toPandas()
    want = duckdb_result(tables, query)
    assert_same_rows(got, want, ordered=ordered)
