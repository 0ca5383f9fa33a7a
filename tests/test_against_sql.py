"""Every job with an equivalent SQL statement gives the same rows as DuckDB."""

import pytest

from comparison import assert_same_rows
from ledgerlake.operators import cleaning, customers as C, marts, profiling_sql as P, reports, star
from ledgerlake.plans import exploration as X, lake as L, reporting as R, verification as V, verification_sql as VS

CASES = [
    (R.drop_null_keys_job, cleaning.DROP_NULL_KEYS_SQL), (R.fill_defaults_job, cleaning.FILL_DEFAULTS_SQL),
    (R.dedup_by_key_job, cleaning.DEDUP_BY_KEY_SQL), (R.parse_timestamp_job, cleaning.PARSE_TIMESTAMP_SQL),
    (R.line_amount_job, cleaning.LINE_AMOUNT_SQL), (R.filter_positive_job, cleaning.FILTER_POSITIVE_SQL),
    (R.cleaning_funnel_job, cleaning.CLEANING_FUNNEL_SQL), (L.silver_clean_job, cleaning.SILVER_CLEAN_SQL),
    (L.silver_rejects_job, cleaning.SILVER_REJECTS_SQL), (R.project_rename_job, star.PROJECT_RENAME_SQL),
    (R.preview_rows_job, reports.PREVIEW_ROWS_SQL), (R.dim_customer_job, star.DIM_CUSTOMER_SQL),
    (R.dim_product_job, star.DIM_PRODUCT_SQL), (R.dim_date_job, star.DIM_DATE_SQL),
    (R.dim_invoice_job, star.DIM_INVOICE_SQL), (R.fact_sales_job, star.FACT_SALES_SQL),
    (L.gold_star_job, star.STAR_COUNTS_SQL), (L.lake_build_job, star.LAKE_BUILD_COUNTS_SQL),
    (L.bronze_ingest_job, "SELECT * FROM invoice_lines"), (L.layer_row_counts_job, star.LAYER_ROW_COUNTS_SQL),
    (R.sales_summary_job, marts.SALES_SUMMARY_SQL), (R.sales_summary_order_basis_job, marts.SALES_SUMMARY_ORDER_BASIS_SQL),
    (R.customer_metrics_job, marts.CUSTOMER_METRICS_SQL), (R.customer_segments_job, marts.CUSTOMER_SEGMENTS_SQL),
    (R.daily_sales_job, reports.DAILY_SALES_SQL), (R.revenue_by_quarter_and_type_job, reports.REVENUE_BY_QUARTER_AND_TYPE_SQL),
    (R.weekday_revenue_job, reports.WEEKDAY_REVENUE_SQL), (R.top_customers_by_spend_job, reports.TOP_CUSTOMERS_BY_SPEND_SQL),
    (R.top_products_by_revenue_job, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (R.country_segment_mix_job, reports.COUNTRY_SEGMENT_MIX_SQL), (R.product_variants_job, reports.PRODUCT_VARIANTS_SQL),
    (R.customer_country_conflicts_job, reports.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (R.describe_by_country_job, reports.DESCRIBE_BY_COUNTRY_SQL), (R.price_outliers_job, reports.PRICE_OUTLIERS_SQL),
    (R.late_arrivals_job, reports.LATE_ARRIVALS_SQL), (R.returns_by_country_month_job, reports.RETURNS_BY_COUNTRY_MONTH_SQL),
    (X.table_profile_job, P.TABLE_PROFILE_SQL), (X.null_counts_job, P.NULL_COUNTS_SQL),
    (X.duplicate_rows_job, P.DUPLICATE_ROWS_SQL), (X.duplicate_values_job, P.DUPLICATE_VALUES_SQL),
    (X.describe_numeric_job, P.DESCRIBE_NUMERIC_SQL), (X.value_counts_job, P.VALUE_COUNTS_SQL),
    (X.distinct_counts_job, P.DISTINCT_COUNTS_SQL), (X.histogram_auto_job, P.HISTOGRAM_AUTO_SQL),
    (X.histogram_fixed_job, P.HISTOGRAM_FIXED_SQL), (X.box_stats_job, P.BOX_STATS_SQL),
    (X.correlation_matrix_job, P.CORRELATION_MATRIX_SQL), (X.cast_measures_job, P.CAST_MEASURES_SQL),
    (X.impute_median_job, P.IMPUTE_MEDIAN_SQL), (X.impute_mode_job, P.IMPUTE_MODE_SQL),
    (X.impute_and_profile_job, P.IMPUTE_AND_PROFILE_SQL),
    (V.quality_report_job, VS.QUALITY_REPORT_SQL), (V.required_columns_job, VS.REQUIRED_COLUMNS_SQL),
    (V.lake_verification_job, VS.LAKE_VERIFICATION_SQL), (V.lake_verdict_job, VS.LAKE_VERDICT_SQL),
    (V.publish_tables_job, VS.PUBLISH_TABLES_SQL), (V.publish_view_job, VS.PUBLISH_VIEW_SQL),
    (V.marts_publish_job, VS.MARTS_PUBLISH_SQL), (V.csv_export_job, VS.CSV_EXPORT_SQL),
    (V.parquet_overwrite_job, VS.PARQUET_OVERWRITE_SQL),
    (R.cohort_retention_job, C.COHORT_RETENTION_SQL), (R.rfm_scores_job, C.RFM_SCORES_SQL),
    (R.product_return_rate_job, C.PRODUCT_RETURN_RATE_SQL),
    (R.basket_size_distribution_job, C.BASKET_SIZE_DISTRIBUTION_SQL),
    (R.country_month_growth_job, C.COUNTRY_MONTH_GROWTH_SQL),
]
ODD_CASES = {R.dedup_by_key_job, L.silver_clean_job, L.silver_rejects_job, R.cleaning_funnel_job,
             R.sales_summary_job, R.customer_metrics_job, R.daily_sales_job, R.price_outliers_job,
             X.duplicate_rows_job, X.duplicate_values_job, X.describe_numeric_job, X.histogram_auto_job,
             X.box_stats_job, X.correlation_matrix_job, X.impute_mode_job, R.late_arrivals_job,
             R.returns_by_country_month_job, R.rfm_scores_job, R.cohort_retention_job}


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in ODD_CASES],
                         ids=[j.__name__ for j, _ in CASES if j in ODD_CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
