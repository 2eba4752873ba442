"""Reference SQL (DuckDB dialect) for the streaming jobs' final results,
over ``order_lines`` and the star tables registered under their names."""

from tillwise.operators.clean_sql import CLEAN_ORDERS_SQL

_KEPT = "WITH kept AS (" + CLEAN_ORDERS_SQL.strip() + ")"

_STEPS = """
, steps AS (
  SELECT s.landed_at, k.m FROM (SELECT DISTINCT landed_at FROM order_lines) s
  LEFT JOIN (SELECT landed_at, max(order_date) AS m FROM kept GROUP BY landed_at) k ON s.landed_at = k.landed_at),
wm AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30
         AS watermark FROM steps),
tagged AS (SELECT k.*, w.watermark FROM kept k JOIN wm w ON k.landed_at = w.landed_at)
"""

# Daily totals of kept lines that are not late under the per-step watermark (30 days).
STREAM_DAILY_SALES_SQL = _KEPT + _STEPS + """
SELECT order_date, CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS sales, count(*) AS lines
FROM tagged WHERE watermark IS NULL OR order_date >= watermark GROUP BY order_date"""

STREAM_LATE_LINES_SQL = _KEPT + _STEPS + """
SELECT row_id, file_name, order_date, CAST(watermark AS DATE) AS watermark FROM tagged WHERE order_date < watermark"""

INCREMENTAL_MONTHLY_SALES_SQL = _KEPT + """
, start AS (SELECT t.year, t.month, sum(CAST(f.sales AS DECIMAL(18,4))) AS s, count(*) AS n
            FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id GROUP BY t.year, t.month),
added AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
                 sum(sales) AS s, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT year, month, CAST(coalesce(sum(s), 0) AS DOUBLE) AS sales, sum(n) AS lines
FROM (SELECT * FROM start UNION ALL SELECT * FROM added) GROUP BY year, month"""

INCREMENTAL_CUSTOMER_TOTALS_SQL = _KEPT + """
, start AS (SELECT customer_id, sum(CAST(sales AS DECIMAL(18,4))) AS s, count(*) AS n
            FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
added AS (SELECT customer_id, sum(sales) AS s, count(*) AS n FROM kept GROUP BY customer_id)
SELECT customer_id, CAST(coalesce(sum(s), 0) AS DOUBLE) AS total_sales, sum(n) AS total_lines
FROM (SELECT * FROM start UNION ALL SELECT * FROM added) GROUP BY customer_id"""

LANDING_HOURLY_COUNTS_SQL = "WITH lines AS (" + CLEAN_ORDERS_SQL.strip().replace(
    "FROM classified WHERE reason IS NULL", "FROM classified").replace(
    "file_name, landed_at\n", "file_name, landed_at, reason\n") + """)
SELECT date_trunc('hour', landed_at) AS window_start, count(DISTINCT file_name) AS files, count(*) AS lines_read,
       count(*) FILTER (WHERE reason IS NULL) AS lines_kept,
       CAST(coalesce(sum(sales) FILTER (WHERE reason IS NULL), 0) AS DOUBLE) AS sales
FROM lines GROUP BY 1"""
