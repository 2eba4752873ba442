"""Reference SQL (DuckDB dialect) for ``behaviour`` and ``addresses``.

Each constant states what the function of the same name returns with its
default parameters; tests compare the Spark results with these.
"""

from tillwise.operators.clean_sql import CLEAN_ORDERS_SQL
from tillwise.operators.reports_sql import WIDE_SALES_VIEW_SQL

_WIDE = f"WITH wide AS ({WIDE_SALES_VIEW_SQL})"

LATE_SHIPMENTS_SQL = _WIDE + """
, d AS (SELECT *, date_diff('day', order_date, ship_date) AS delay FROM wide
        WHERE ship_mode IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL),
usual AS (SELECT ship_mode, quantile_disc(delay, 0.9) AS usual FROM d GROUP BY ship_mode)
SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE delay > usual) AS late_lines,
       count(*) FILTER (WHERE delay > usual) / count(*) AS late_share
FROM d JOIN usual USING (ship_mode) WHERE region IS NOT NULL GROUP BY ALL"""

COHORT_RETENTION_SQL = _WIDE + """
, a AS (SELECT customer_id, date_trunc('month', order_date) AS m, CAST(sales AS DECIMAL(18,4)) AS s,
               min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
        FROM wide WHERE order_date IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM a GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, m) AS INT) AS months_since,
       any_value(n) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(n) AS retention, CAST(coalesce(sum(s), 0) AS DOUBLE) AS sales
FROM a JOIN sizes USING (cohort) GROUP BY cohort, m"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM fact_sales
              WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS rank FROM pairs)
SELECT r.product_id, CAST(rank AS INT) AS rank, companion_id, together AS orders_together, together / p.n AS share,
       (together / p.n) / (c.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM ranked r JOIN orders p ON p.product_id = r.product_id JOIN orders c ON c.product_id = companion_id
WHERE rank <= 10"""

UNUSUAL_SALES_DAYS_SQL = _WIDE + """
, sold AS (SELECT region, category, order_date AS date, coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS s FROM wide
           WHERE region IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
days AS (SELECT region, category, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM sold GROUP BY region, category),
daily AS (SELECT region, category, date, CAST(coalesce(s, 0) AS DOUBLE) AS sales
          FROM days LEFT JOIN sold USING (region, category, date)),
judged AS (SELECT *, row_number() OVER o AS day, avg(sales) OVER b AS expected, stddev_pop(sales) OVER b AS deviation
           FROM daily WINDOW o AS (PARTITION BY region, category ORDER BY date),
                b AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT region, category, date, sales, expected, deviation FROM judged
WHERE day > 28 AND abs(sales - expected) > 3 * deviation"""

CUSTOMER_HISTORY_SQL = f"""
WITH daily AS (SELECT customer_id, order_date, arg_min({{'city': city, 'state': state,
                      'postal_code': CAST(postal_code AS VARCHAR), 'region': region}}, row_id) AS a
               FROM ({CLEAN_ORDERS_SQL}) GROUP BY customer_id, order_date),
starts AS (SELECT * FROM (SELECT *, lag(a) OVER (PARTITION BY customer_id ORDER BY order_date) AS b FROM daily)
           WHERE a IS DISTINCT FROM b)
SELECT customer_id, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - 1 AS DATE) AS valid_to,
       a.city, a.state, a.postal_code, a.region FROM starts"""

CONFORM_CUSTOMER_ADDRESSES_SQL = """
WITH tidy AS (SELECT customer_id, postal_code, nullif(trim(regexp_replace(state, '\\s+', ' ', 'g')), '') AS state,
                     nullif(trim(regexp_replace(city, '\\s+', ' ', 'g')), '') AS city FROM dim_customer),
named AS (SELECT customer_id, postal_code, city, coalesce(state_name, state) AS state, code FROM tidy
          LEFT JOIN state_centers ON lower(state) IN (lower(code), lower(state_name))),
spelled AS (SELECT state, city, count(*) AS n FROM named GROUP BY state, city),
agreed AS (SELECT state, lower(city) AS folded, first(city ORDER BY n DESC, city) AS city FROM spelled GROUP BY ALL)
SELECT customer_id, a.city, n.state, code AS state_code,
       CASE WHEN regexp_full_match(postal_code, '[0-9]{1,5}') THEN lpad(postal_code, 5, '0') END AS postal_code
FROM named n LEFT JOIN agreed a ON a.state IS NOT DISTINCT FROM n.state AND folded = lower(n.city)"""
