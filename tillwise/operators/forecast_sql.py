"""Reference SQL (DuckDB dialect) for the mining inputs and the deterministic
parts of the forecasts, over the star tables registered under their names."""

from tillwise.operators.reports_sql import WIDE_SALES_VIEW_SQL

_SUM = "CAST(coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE)"

CUSTOMER_TOTALS_SQL = f"""
SELECT f.customer_id, {_SUM} AS total_sales, count(f.order_id) AS total_orders
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY f.customer_id"""

CUSTOMER_FEATURES_SQL = "WITH wide AS (" + WIDE_SALES_VIEW_SQL + f""")
SELECT customer_id, {_SUM} AS total_sales, count(segment) AS total_orders FROM wide GROUP BY customer_id"""

STANDARDIZE_CUSTOMER_FEATURES_SQL = "WITH feats AS (" + CUSTOMER_FEATURES_SQL + """)
SELECT customer_id, total_sales, total_orders,
       CASE WHEN stddev_pop(total_sales) OVER () = 0 THEN 0.0
            ELSE (total_sales - avg(total_sales) OVER ()) / stddev_pop(total_sales) OVER () END AS z_sales,
       CASE WHEN stddev_pop(total_orders) OVER () = 0 THEN 0.0
            ELSE (total_orders - avg(total_orders) OVER ()) / stddev_pop(total_orders) OVER () END AS z_orders
FROM feats"""

MINING_INPUT_SQL = """
SELECT f.customer_id, c.segment, f.sales, t.year, t.month
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_time t ON f.time_id = t.time_id"""

MONTHLY_MODEL_INPUT_SQL = "WITH m AS (" + MINING_INPUT_SQL + f"""),
agg AS (SELECT make_date(year, month, 1) AS date, {_SUM} AS sales FROM m
        WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(quarter(date) AS INTEGER) AS quarter, sales
FROM agg"""

FUTURE_MONTHS_SQL = "WITH mm AS (" + MONTHLY_MODEL_INPUT_SQL + """),
d AS (SELECT CAST(last_day(max(date) + to_months(CAST(i AS INTEGER))) AS DATE) AS date
      FROM mm, range(1, 13) r(i) GROUP BY i HAVING max(date) IS NOT NULL)
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(quarter(date) AS INTEGER) AS quarter FROM d"""

DAILY_SALES_TOTALS_SQL = f"""
SELECT t.order_date, {_SUM} AS total_sales
FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id
WHERE t.order_date IS NOT NULL GROUP BY t.order_date"""

DAILY_HISTORY_SQL = "WITH d AS (" + DAILY_SALES_TOTALS_SQL + """)
SELECT order_date, total_sales, CAST(date_diff('day', DATE '0001-01-01', order_date) + 1 AS INTEGER)
       AS order_date_ordinal FROM d"""

FORECAST_DAILY_TREND_SQL = "WITH h AS (" + DAILY_HISTORY_SQL + """),
fit AS (SELECT regr_slope(total_sales, order_date_ordinal) AS b, avg(total_sales) AS my,
               avg(order_date_ordinal) AS mx, max(order_date) AS last, count(*) AS n FROM h),
days AS (SELECT CAST(last + CAST(i AS INTEGER) AS DATE) AS date, b, my, mx FROM fit, range(0, 30) r(i)
         WHERE n >= 2 AND b IS NOT NULL)
SELECT date, my + b * ((date_diff('day', DATE '0001-01-01', date) + 1) - mx) AS predicted_sales FROM days"""
