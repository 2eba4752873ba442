"""Plan properties: no Python in query plans, filters and pruning reach the scans."""

import os

import pytest

from tillwise.plans import cleaning_jobs, mining_jobs, report_jobs, warehouse_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    report_jobs.home_headline, report_jobs.top_product_per_city, report_jobs.sales_by_map_point,
    report_jobs.headline_by_region_year, cleaning_jobs.clean_orders, cleaning_jobs.null_counts,
    warehouse_jobs.merge_dim_customer, warehouse_jobs.customer_address_conflicts,
    mining_jobs.customer_features, mining_jobs.monthly_model_input, mining_jobs.forecast_daily_trend,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", QUERIES, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_pruning_reach_the_scans(spark, data_root):
    df = report_jobs.category_sales_for_region_year(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()
    assert "EqualTo(region,West)" in text
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in text
    fact_scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines()
                  if "FileScan parquet" in line and "sales_id" not in line and "fact_sales" in line]
    assert all("customer_name" not in line for line in fact_scans)


def test_customer_aggregates_combine_before_the_shuffle(spark, data_root):
    """A customer holding a large share of the facts is reduced on the map side."""
    plan = _plan(mining_jobs.customer_features(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan
    before_shuffle = plan.split("Exchange hashpartitioning(customer_id")[1]
    assert "partial_sum" in before_shuffle


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from pyspark.sql import functions as F

    from tests.helpers import canonical
    from tillwise.operators import reports
    from tillwise.sources.tables import Star, read_star
    star = read_star(spark, os.path.join(data_root, "odd"))
    shuffled = Star(star.dim_customer.repartition(3), star.dim_product.repartition(5),
                    star.dim_time.repartition(2), star.fact_sales.repartition(13).orderBy(F.rand(7)))
    for op in (reports.home_headline, reports.top_product_per_city, reports.states_ranked,
               reports.category_growth, reports.ship_delay_by_mode, reports.repeat_customers):
        a = op(reports.wide_sales_view(star)).collect()
        b = op(reports.wide_sales_view(shuffled)).collect()
        assert canonical(tuple(r) for r in a) == canonical(tuple(r) for r in b), op.__name__
