"""Every query with reference SQL returns the same rows as DuckDB running it,
on the odd tables (nulls, repeated rows, repeated keys) and on sf0.001."""

import os

import pytest

from tests.helpers import canonical, duck
from tillwise.operators import behaviour_sql, clean_sql, forecast_sql, reports_sql, warehouse_sql
from tillwise.plans import cleaning_jobs, mining_jobs, report_jobs, warehouse_jobs
from tillwise.streaming import daily_sales, streaming_sql, summaries

CASES = {
    "wide_sales_view": (report_jobs.wide_sales_view, reports_sql.WIDE_SALES_VIEW_SQL),
    "home_headline": (report_jobs.home_headline, reports_sql.HOME_HEADLINE_SQL),
    "category_sales_for_region_year": (report_jobs.category_sales_for_region_year,
                                       reports_sql.CATEGORY_SALES_FOR_REGION_YEAR_SQL),
    "sales_by_category": (report_jobs.sales_by_category, reports_sql.SALES_BY_CATEGORY_SQL),
    "sales_by_sub_category": (report_jobs.sales_by_sub_category, reports_sql.SALES_BY_SUB_CATEGORY_SQL),
    "sales_by_segment": (report_jobs.sales_by_segment, reports_sql.SALES_BY_SEGMENT_SQL),
    "ship_delay_by_mode": (report_jobs.ship_delay_by_mode, reports_sql.SHIP_DELAY_BY_MODE_SQL),
    "category_growth": (report_jobs.category_growth, reports_sql.CATEGORY_GROWTH_SQL),
    "repeat_customers": (report_jobs.repeat_customers, reports_sql.REPEAT_CUSTOMERS_SQL),
    "late_shipments": (report_jobs.late_shipments, behaviour_sql.LATE_SHIPMENTS_SQL),
    "cohort_retention": (report_jobs.cohort_retention, behaviour_sql.COHORT_RETENTION_SQL),
    "products_bought_together": (report_jobs.products_bought_together, behaviour_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "unusual_sales_days": (report_jobs.unusual_sales_days, behaviour_sql.UNUSUAL_SALES_DAYS_SQL),
    "customer_history": (warehouse_jobs.customer_history, behaviour_sql.CUSTOMER_HISTORY_SQL),
    "conform_customer_addresses": (warehouse_jobs.conform_customer_addresses,
                                   behaviour_sql.CONFORM_CUSTOMER_ADDRESSES_SQL),
    "region_sales_share": (report_jobs.region_sales_share, reports_sql.REGION_SALES_SHARE_SQL),
    "category_sales_share": (report_jobs.category_sales_share, reports_sql.CATEGORY_SALES_SHARE_SQL),
    "daily_sales": (report_jobs.daily_sales, reports_sql.DAILY_SALES_SQL),
    "monthly_sales": (report_jobs.monthly_sales, reports_sql.MONTHLY_SALES_SQL),
    "sales_by_city_product": (report_jobs.sales_by_city_product, reports_sql.SALES_BY_CITY_PRODUCT_SQL),
    "top_product_per_city": (report_jobs.top_product_per_city, reports_sql.TOP_PRODUCT_PER_CITY_SQL),
    "top_products": (report_jobs.top_products, reports_sql.TOP_PRODUCTS_SQL),
    "states_ranked": (report_jobs.states_ranked, reports_sql.STATES_RANKED_SQL),
    "top_cities": (report_jobs.top_cities, reports_sql.TOP_CITIES_SQL),
    "sales_by_map_point": (report_jobs.sales_by_map_point, reports_sql.SALES_BY_MAP_POINT_SQL),
    "filter_options": (report_jobs.filter_options, reports_sql.FILTER_OPTIONS_SQL),
    "date_bounds": (report_jobs.date_bounds, reports_sql.DATE_BOUNDS_SQL),
    "state_coordinates": (report_jobs.state_coordinates, reports_sql.STATE_COORDINATES_SQL),
    "state_coordinates_by_prefix": (report_jobs.state_coordinates_by_prefix,
                                    reports_sql.STATE_COORDINATES_BY_PREFIX_SQL),
    "headline_by_region_year": (report_jobs.headline_by_region_year, reports_sql.HEADLINE_BY_REGION_YEAR_SQL),
    "customer_lifetime": (report_jobs.customer_lifetime, reports_sql.CUSTOMER_LIFETIME_SQL),
    "suspected_double_loads": (report_jobs.suspected_double_loads, reports_sql.SUSPECTED_DOUBLE_LOADS_SQL),
    "warehouse_sql": (report_jobs.warehouse_sql, report_jobs.ORDERS_BY_MODE_AND_YEAR),
    "scan_raw_lines": (cleaning_jobs.scan_raw_lines, clean_sql.SCAN_RAW_LINES_SQL),
    "parse_line_fields": (cleaning_jobs.parse_line_fields, clean_sql.PARSE_LINE_FIELDS_SQL),
    "clean_orders": (cleaning_jobs.clean_orders, clean_sql.CLEAN_ORDERS_SQL),
    "quarantine_rejected_lines": (cleaning_jobs.quarantine_rejected_lines, clean_sql.QUARANTINE_REJECTED_LINES_SQL),
    "export_cleaned_csv": (cleaning_jobs.export_cleaned_csv, clean_sql.CLEAN_ORDERS_SQL),
    "preview_lines": (cleaning_jobs.preview_lines, clean_sql.PREVIEW_LINES_SQL),
    "table_shape": (cleaning_jobs.table_shape, clean_sql.TABLE_SHAPE_SQL),
    "describe_numeric": (cleaning_jobs.describe_numeric, clean_sql.DESCRIBE_NUMERIC_SQL),
    "column_info": (cleaning_jobs.column_info, clean_sql.COLUMN_INFO_SQL),
    "null_counts": (cleaning_jobs.null_counts, clean_sql.NULL_COUNTS_SQL),
    "rows_with_nulls": (cleaning_jobs.rows_with_nulls, clean_sql.ROWS_WITH_NULLS_SQL),
    "quarantine_reasons_by_file": (cleaning_jobs.quarantine_reasons_by_file,
                                   clean_sql.QUARANTINE_REASONS_BY_FILE_SQL),
    "merge_dim_customer": (warehouse_jobs.merge_dim_customer, warehouse_sql.MERGE_DIM_CUSTOMER_SQL),
    "merge_dim_product": (warehouse_jobs.merge_dim_product, warehouse_sql.MERGE_DIM_PRODUCT_SQL),
    "merge_dim_time": (warehouse_jobs.merge_dim_time, warehouse_sql.MERGE_DIM_TIME_SQL),
    "append_fact_sales": (warehouse_jobs.append_fact_sales, warehouse_sql.APPEND_FACT_SALES_SQL),
    "warehouse_integrity_audit": (warehouse_jobs.warehouse_integrity_audit,
                                  warehouse_sql.WAREHOUSE_INTEGRITY_AUDIT_SQL),
    "customer_address_conflicts": (warehouse_jobs.customer_address_conflicts,
                                   warehouse_sql.CUSTOMER_ADDRESS_CONFLICTS_SQL),
    "customer_totals": (mining_jobs.customer_totals, forecast_sql.CUSTOMER_TOTALS_SQL),
    "customer_features": (mining_jobs.customer_features, forecast_sql.CUSTOMER_FEATURES_SQL),
    "standardize_customer_features": (mining_jobs.standardize_customer_features,
                                      forecast_sql.STANDARDIZE_CUSTOMER_FEATURES_SQL),
    "mining_input": (mining_jobs.mining_input, forecast_sql.MINING_INPUT_SQL),
    "monthly_model_input": (mining_jobs.monthly_model_input, forecast_sql.MONTHLY_MODEL_INPUT_SQL),
    "future_months": (mining_jobs.future_months, forecast_sql.FUTURE_MONTHS_SQL),
    "daily_sales_totals": (mining_jobs.daily_sales_totals, forecast_sql.DAILY_SALES_TOTALS_SQL),
    "daily_history": (mining_jobs.daily_history, forecast_sql.DAILY_HISTORY_SQL),
    "forecast_daily_trend": (mining_jobs.forecast_daily_trend, forecast_sql.FORECAST_DAILY_TREND_SQL),
    "stream_daily_sales": (daily_sales.stream_daily_sales, streaming_sql.STREAM_DAILY_SALES_SQL),
    "stream_late_lines": (daily_sales.stream_late_lines, streaming_sql.STREAM_LATE_LINES_SQL),
    "landing_hourly_counts": (summaries.landing_hourly_counts, streaming_sql.LANDING_HOURLY_COUNTS_SQL),
    "incremental_monthly_sales": (summaries.incremental_monthly_sales,
                                  streaming_sql.INCREMENTAL_MONTHLY_SALES_SQL),
    "incremental_customer_totals": (summaries.incremental_customer_totals,
                                    streaming_sql.INCREMENTAL_CUSTOMER_TOTALS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    got = job(spark, sf_dir)
    want = duck(sf_dir).sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns]
    assert canonical(tuple(r) for r in got.collect()) == canonical(want.fetchall())


def test_dashboard_tables_match_single_reports(spark, data_root):
    """Reports served from the dashboard's sales cube equal the same reports
    computed directly, under a filter."""
    import datetime as dt

    from tests.helpers import canonical as canon
    from tillwise.operators.reports import SalesFilter
    sf_dir = os.path.join(data_root, "odd")
    flt = SalesFilter(region="West", start_date=dt.date(2020, 1, 1))
    tables = report_jobs.dashboard_tables(spark, sf_dir, flt)
    for name, df in tables.items():
        direct = getattr(report_jobs, name)
        want = direct(spark, sf_dir) if name in ("filter_options", "date_bounds") else direct(spark, sf_dir, flt)
        assert canon(tuple(r) for r in df.collect()) == canon(tuple(r) for r in want.collect()), name
