"""Report jobs over a star schema stored under one folder.

Each function takes a session and the folder holding ``dim_customer``,
``dim_product``, ``dim_time``, ``fact_sales`` and ``state_centers`` as
Parquet, and returns the report under the given filter (default: none).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import exact_sum
from tillwise.operators import behaviour, geo, reports
from tillwise.operators.reports import ALL, NO_FILTER, SalesFilter
from tillwise.session import new_run_folder
from tillwise.sources.tables import read_state_centers, register_star_views
from tillwise.sources.warehouse_store import read_star


def _view(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.filtered_detail(read_star(spark, base_dir), flt)


def _all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.wide_sales_view(read_star(spark, base_dir))


def wide_sales_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows(spark, base_dir)


def filtered_detail(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return _view(spark, base_dir, flt)


def home_headline(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.home_headline(_view(spark, base_dir, flt))


def category_sales_for_region_year(spark: SparkSession, base_dir: str,
                                   region: str = "West", year: int = 2024) -> DataFrame:
    return reports.category_sales_for_region_year(read_star(spark, base_dir), region, year)


def sales_by_category(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_category(_view(spark, base_dir, flt))


def sales_by_sub_category(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_sub_category(_view(spark, base_dir, flt))


def sales_by_region(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_region(_view(spark, base_dir, flt))


def region_sales_share(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.region_sales_share(_view(spark, base_dir, flt))


def category_sales_share(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.category_sales_share(_view(spark, base_dir, flt))


def daily_sales(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.daily_sales(_view(spark, base_dir, flt))


def monthly_sales(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.monthly_sales(_view(spark, base_dir, flt))


def sales_by_segment(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_segment(_view(spark, base_dir, flt))


def repeat_customers(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.repeat_customers(_view(spark, base_dir, flt))


def category_growth(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.category_growth(_view(spark, base_dir, flt))


def ship_delay_by_mode(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.ship_delay_by_mode(_view(spark, base_dir, flt))


def sales_by_product_name(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_product_name(_view(spark, base_dir, flt))


def sales_by_city_product(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_city_product(_view(spark, base_dir, flt))


def top_product_per_city(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.top_product_per_city(_view(spark, base_dir, flt))


def top_products(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER, n: int = 10) -> DataFrame:
    return reports.top_products(_view(spark, base_dir, flt), n)


def sales_by_state(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.sales_by_state(_view(spark, base_dir, flt))


def states_ranked(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return reports.states_ranked(_view(spark, base_dir, flt))


def sales_by_city(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER,
                  in_state: str = ALL) -> DataFrame:
    return reports.sales_by_city(_view(spark, base_dir, flt), in_state)


def top_cities(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER, n: int = 10,
               in_state: str = ALL) -> DataFrame:
    return reports.top_cities(_view(spark, base_dir, flt), n, in_state)


def sales_by_map_point(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return geo.sales_by_map_point(_view(spark, base_dir, flt), read_state_centers(spark, base_dir))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.filter_options(_all_rows(spark, base_dir))


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.date_bounds(_all_rows(spark, base_dir))


def state_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.state_coordinates(read_star(spark, base_dir).dim_customer, read_state_centers(spark, base_dir))


def state_coordinates_by_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.state_coordinates(read_star(spark, base_dir).dim_customer,
                                 read_state_centers(spark, base_dir), match="prefix")


def headline_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.headline_by_region_year(_all_rows(spark, base_dir))


def customer_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_lifetime(_all_rows(spark, base_dir))


def late_shipments(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Write the filtered lines that shipped late to a folder of this run and
    count them per region and month."""
    judged = behaviour.judged_shipments(_all_rows(spark, base_dir), _view(spark, base_dir, flt))
    judged.filter("late").drop("late").write.parquet(f"{new_run_folder(spark, 'late_shipments')}/late_lines")
    return behaviour.late_shipments(judged)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.cohort_retention(_all_rows(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return behaviour.products_bought_together(read_star(spark, base_dir).fact_sales, n)


def unusual_sales_days(spark: SparkSession, base_dir: str, window: int = 28, limit: float = 3.0) -> DataFrame:
    return behaviour.unusual_sales_days(_all_rows(spark, base_dir), window, limit)


def suspected_double_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.suspected_double_loads(read_star(spark, base_dir))


ORDERS_BY_MODE_AND_YEAR = """
SELECT f.ship_mode, t.year, COUNT(DISTINCT f.order_id) AS orders, SUM(f.sales) AS sales
FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id GROUP BY f.ship_mode, t.year"""


def warehouse_sql(spark: SparkSession, base_dir: str, statement: str = ORDERS_BY_MODE_AND_YEAR) -> DataFrame:
    """Any SQL query over the warehouse tables by name."""
    register_star_views(read_star(spark, base_dir))
    return spark.sql(statement)


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_counts(_all_rows(spark, base_dir))


def approx_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_sales_quantiles(_all_rows(spark, base_dir))


# The dashboard pages and the reports each shows, all under one filter.
DASHBOARD_PAGES = {
    "home": ("home_headline", "sales_by_category", "sales_by_region", "region_sales_share",
             "category_sales_share", "top_products"),
    "data_overview": ("filtered_detail",),
    "sales_trends": ("sales_by_category", "sales_by_region", "region_sales_share", "daily_sales",
                     "category_growth"),
    "category_analysis": ("sales_by_category", "sales_by_sub_category"),
    "product_analysis": ("top_product_per_city", "top_products", "sales_by_category",
                         "category_sales_share"),
    "location_analysis": ("states_ranked", "top_cities", "sales_by_map_point"),
    "forecasting": ("monthly_sales",),
    "filters": ("filter_options", "date_bounds"),
}


# Wide-view columns the sum-based dashboard reports group by.
CUBE_KEYS = ("category", "sub_category", "region", "state", "city", "product_name", "order_date", "year", "month")


def sales_cube(view: DataFrame) -> DataFrame:
    """The filtered view reduced to one row per combination of report keys.

    ``sales`` is the exact sum of the cell returned as a double; a cell's sum is
    far below 2**53 / 10**4, so reports re-summing it as ``decimal(18,4)``
    recover the exact value. A cell whose sales are all null sums to 0, which
    is what any report grouping it would show.
    """
    return view.groupBy(*CUBE_KEYS).agg(exact_sum("sales").cast("double").alias("sales"))


def dashboard_tables(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> dict[str, DataFrame]:
    """Every dashboard result table under one shared filter, keyed by report name.

    The star join runs once into a sales cube written below the checkpoint
    folder; every sum-based report aggregates the cube instead of the facts.
    Only the headline's distinct counts and the detail page read the filtered
    view itself.
    """
    view = _view(spark, base_dir, flt)
    folder = new_run_folder(spark, "dashboard")
    sales_cube(view).write.parquet(f"{folder}/cube")
    cube = spark.read.parquet(f"{folder}/cube")
    options = _all_rows(spark, base_dir).select("region", "state", "city", "order_date")
    centers = read_state_centers(spark, base_dir)
    return {
        "home_headline": reports.home_headline(view),
        "filtered_detail": view,
        "sales_by_category": reports.sales_by_category(cube),
        "sales_by_sub_category": reports.sales_by_sub_category(cube),
        "sales_by_region": reports.sales_by_region(cube),
        "region_sales_share": reports.region_sales_share(cube),
        "category_sales_share": reports.category_sales_share(cube),
        "daily_sales": reports.daily_sales(cube),
        "monthly_sales": reports.monthly_sales(cube),
        "category_growth": reports.category_growth(cube),
        "top_product_per_city": reports.top_product_per_city(cube),
        "top_products": reports.top_products(cube),
        "states_ranked": reports.states_ranked(cube),
        "top_cities": reports.top_cities(cube),
        "sales_by_map_point": geo.sales_by_map_point(cube, centers),
        "filter_options": reports.filter_options(options),
        "date_bounds": reports.date_bounds(options),
    }


def dashboard_report(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Summary of every dashboard table under one filter: report, page(s), row count."""
    tables = dashboard_tables(spark, base_dir, flt)
    pages: dict[str, list[str]] = {}
    for page, names in DASHBOARD_PAGES.items():
        for name in names:
            pages.setdefault(name, []).append(page)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("report"), F.lit(",".join(pages[name])).alias("pages"), "rows")
        for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_dashboard(spark: SparkSession, base_dir: str, flt: SalesFilter = NO_FILTER, n: int = 10,
                      in_state: str = ALL, out_dir: str | None = None) -> DataFrame:
    """The figures of all dashboard pages as one long table for other tools.

    The filtered lines are written once, as the table ``filtered_detail``; every
    figure is computed from them and written to the table ``dashboard``, which is
    returned. Both lie under ``out_dir``, by default a folder of this run.
    """
    out_dir = out_dir or new_run_folder(spark, "published")
    _view(spark, base_dir, flt).write.parquet(f"{out_dir}/filtered_detail")
    detail = spark.read.parquet(f"{out_dir}/filtered_detail")
    headline = reports.home_headline(detail).select(F.explode(F.create_map(*[
        part for c in ("total_sales", "total_orders", "total_products", "unique_customers")
        for part in (F.lit(c), F.col(c).cast("double"))])).alias("entry", "sales"))
    figures = {
        "home_headline": (headline, "entry"),
        "sales_by_category": (reports.sales_by_category(detail), "category"),
        "sales_by_sub_category": (reports.sales_by_sub_category(detail), "sub_category"),
        "sales_by_region": (reports.sales_by_region(detail), "region"),
        "daily_sales": (reports.daily_sales(detail), "order_date"),
        "top_products": (reports.top_products(detail, n), "product_name"),
        "top_product_per_city": (reports.top_product_per_city(detail), "city"),
        "top_cities": (reports.top_cities(detail, n, in_state), "city"),
        "sales_by_map_point": (geo.sales_by_map_point(detail, read_state_centers(spark, base_dir)), "state"),
    }
    only = lambda table, name, column, kind: (F.col(column) if name == table else F.lit(None)).cast(kind).alias(
        "detail" if kind == "string" else column)
    rows = [df.select(F.lit(name).alias("table_name"), F.col(entry).cast("string").alias("entry"),
                      only("top_product_per_city", name, "product_name", "string"), F.col("sales").alias("value"),
                      only("sales_by_map_point", name, "latitude", "double"),
                      only("sales_by_map_point", name, "longitude", "double"))
            for name, (df, entry) in figures.items()]
    reduce(DataFrame.unionByName, rows).write.parquet(f"{out_dir}/dashboard")
    return spark.read.parquet(f"{out_dir}/dashboard")
