"""Reference SQL (DuckDB dialect) for merging a cleaned batch into the star schema.

The batch is the cleaning result over ``order_lines``; the star tables are
registered under their own names.
"""

from tillwise.operators.clean_sql import CLEAN_ORDERS_SQL

_BATCH = "WITH batch AS (" + CLEAN_ORDERS_SQL.strip() + ")"

# Existing customers plus first-seen new ones (lowest row_id wins).
MERGE_DIM_CUSTOMER_SQL = _BATCH + """
, firsts AS (
  SELECT customer_id, customer_name, segment, country, city, state, CAST(postal_code AS VARCHAR) AS postal_code,
         region, row_number() OVER (PARTITION BY customer_id ORDER BY row_id) AS rn
  FROM batch)
SELECT * FROM dim_customer
UNION ALL
SELECT customer_id, customer_name, segment, country, city, state, postal_code, region FROM firsts
WHERE rn = 1 AND customer_id NOT IN (SELECT customer_id FROM dim_customer)"""

MERGE_DIM_PRODUCT_SQL = _BATCH + """
, firsts AS (
  SELECT product_id, product_name, category, sub_category,
         row_number() OVER (PARTITION BY product_id ORDER BY row_id) AS rn
  FROM batch)
SELECT * FROM dim_product
UNION ALL
SELECT product_id, product_name, category, sub_category FROM firsts
WHERE rn = 1 AND product_id NOT IN (SELECT product_id FROM dim_product)"""

_NEW_PAIRS = """
, pairs AS (SELECT order_date, ship_date, min(row_id) AS first_row FROM batch GROUP BY order_date, ship_date),
unseen AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.order_date = p.order_date AND t.ship_date = p.ship_date)),
new_pairs AS (
  SELECT CAST(coalesce((SELECT max(time_id) FROM dim_time), 0)
              + row_number() OVER (ORDER BY first_row) AS BIGINT) AS time_id,
         order_date, ship_date, CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day
  FROM unseen),
merged_time AS (SELECT * FROM dim_time UNION ALL SELECT * FROM new_pairs)
"""

MERGE_DIM_TIME_SQL = _BATCH + _NEW_PAIRS + "SELECT * FROM merged_time"

# New facts: consecutive sales_id in row_id order, smallest time_id of the pair.
APPEND_FACT_SALES_SQL = _BATCH + _NEW_PAIRS + """
, pair_key AS (SELECT order_date, ship_date, min(time_id) AS time_id FROM merged_time GROUP BY order_date, ship_date)
SELECT CAST(coalesce((SELECT max(sales_id) FROM fact_sales), 0) + row_number() OVER (ORDER BY b.row_id) AS BIGINT)
         AS sales_id,
       b.order_id, b.product_id, b.customer_id, k.time_id, b.ship_mode, CAST(b.sales AS DOUBLE) AS sales
FROM batch b JOIN pair_key k ON b.order_date = k.order_date AND b.ship_date = k.ship_date"""

WAREHOUSE_INTEGRITY_AUDIT_SQL = """
SELECT 'dim_product.product_id null' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM dim_product
UNION ALL SELECT 'dim_product.product_id duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL SELECT 'dim_customer.customer_id null', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer.customer_id duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT 'dim_time.time_id null', count(*) FILTER (WHERE time_id IS NULL) FROM dim_time
UNION ALL SELECT 'dim_time.time_id duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM dim_time WHERE time_id IS NOT NULL GROUP BY time_id)
UNION ALL SELECT 'fact_sales.sales_id null', count(*) FILTER (WHERE sales_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales.sales_id duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM fact_sales WHERE sales_id IS NOT NULL GROUP BY sales_id)
UNION ALL SELECT 'fact_sales.product_id orphan', count(*) FROM fact_sales f
  WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
UNION ALL SELECT 'fact_sales.customer_id orphan', count(*) FROM fact_sales f
  WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT 'fact_sales.time_id orphan', count(*) FROM fact_sales f
  WHERE f.time_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_id = f.time_id)"""

CUSTOMER_ADDRESS_CONFLICTS_SQL = "WITH merged AS (" + MERGE_DIM_CUSTOMER_SQL.strip() + "), " + \
    CLEAN_ORDERS_SQL.strip()[len("WITH "):].replace("\nSELECT row_id, order_id", ", batch AS (\nSELECT row_id, order_id", 1) \
    + """)
, addr AS (SELECT customer_id, city, state, CAST(postal_code AS VARCHAR) AS postal_code, count(*) AS lines
           FROM batch GROUP BY customer_id, city, state, CAST(postal_code AS VARCHAR))
SELECT a.customer_id, m.city AS kept_city, m.state AS kept_state, m.postal_code AS kept_postal_code,
       a.city, a.state, a.postal_code, a.lines
FROM addr a JOIN merged m ON a.customer_id = m.customer_id
WHERE NOT (a.city IS NOT DISTINCT FROM m.city AND a.state IS NOT DISTINCT FROM m.state
           AND a.postal_code IS NOT DISTINCT FROM m.postal_code)"""
