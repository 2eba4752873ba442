"""Reference SQL (DuckDB dialect) for the dashboard reports.

Each constant states, over the tables registered under their own names, what
the report of the same name in ``reports`` and ``geo`` returns under the
default filter. Tests compare the Spark results with these.
"""

# Every fact with its product, customer and date-pair attributes.
WIDE_SALES_VIEW_SQL = """
SELECT f.sales_id, f.order_id, f.product_id, f.customer_id, f.time_id, f.ship_mode, f.sales,
       p.product_name, p.category, p.sub_category, c.customer_name, c.segment,
       t.order_date, t.ship_date, t.year, t.month, t.day, c.region, c.state, c.city
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_time t ON f.time_id = t.time_id
"""

_WIDE = "WITH wide AS (" + WIDE_SALES_VIEW_SQL + ") "
_FILTERED = _WIDE + ", filtered AS (SELECT * FROM wide WHERE order_date IS NOT NULL) "
_SUM = "CAST(coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE)"

# The data-overview rows under the default filter.
FILTERED_DETAIL_SQL = _FILTERED + "SELECT * FROM filtered"

SALES_BY_CATEGORY_SQL = _FILTERED + f"""
SELECT category, {_SUM} AS sales FROM filtered WHERE category IS NOT NULL GROUP BY category"""

SALES_BY_SUB_CATEGORY_SQL = _FILTERED + f"""
SELECT sub_category, {_SUM} AS sales FROM filtered WHERE sub_category IS NOT NULL GROUP BY sub_category"""

SALES_BY_REGION_SQL = _FILTERED + f"""
SELECT region, {_SUM} AS sales FROM filtered WHERE region IS NOT NULL GROUP BY region"""

SALES_BY_STATE_SQL = _FILTERED + f"""
SELECT state, {_SUM} AS sales FROM filtered WHERE state IS NOT NULL GROUP BY state"""

SALES_BY_SEGMENT_SQL = _FILTERED + f"""
SELECT segment, {_SUM} AS sales FROM filtered WHERE segment IS NOT NULL GROUP BY segment"""

# Customers per region and year, and those who bought in more than one month.
REPEAT_CUSTOMERS_SQL = _FILTERED + """
, per AS (SELECT region, year, customer_id, count(DISTINCT month) AS m FROM filtered
          WHERE region IS NOT NULL AND year IS NOT NULL AND customer_id IS NOT NULL AND month IS NOT NULL
          GROUP BY region, year, customer_id)
SELECT region, year, count(*) AS customers, count(*) FILTER (WHERE m > 1) AS repeat_customers,
       CAST(count(*) FILTER (WHERE m > 1) AS DOUBLE) / count(*) AS repeat_share
FROM per GROUP BY region, year"""

# Sales per category, region and year with the previous year's sales and growth.
CATEGORY_GROWTH_SQL = _FILTERED + """
, agg AS (SELECT category, region, year, coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS s FROM filtered
          WHERE category IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL GROUP BY category, region, year)
SELECT a.category, a.region, a.year, CAST(a.s AS DOUBLE) AS sales, CAST(p.s AS DOUBLE) AS previous_sales,
       CASE WHEN p.s IS NULL OR p.s = 0 THEN NULL
            ELSE (CAST(a.s AS DOUBLE) - CAST(p.s AS DOUBLE)) / CAST(p.s AS DOUBLE) END AS growth
FROM agg a LEFT JOIN agg p ON p.category = a.category AND p.region = a.region AND p.year = a.year - 1"""

SHIP_DELAY_BY_MODE_SQL = _FILTERED + """
, d AS (SELECT ship_mode, date_diff('day', order_date, ship_date) AS delay FROM filtered
        WHERE ship_mode IS NOT NULL AND ship_date IS NOT NULL)
SELECT ship_mode, count(*) AS n, avg(delay) AS mean, CAST(min(delay) AS INTEGER) AS min,
       quantile_cont(delay, 0.25) AS q25, quantile_cont(delay, 0.5) AS q50, quantile_cont(delay, 0.75) AS q75,
       CAST(max(delay) AS INTEGER) AS max
FROM d GROUP BY ship_mode"""

SALES_BY_PRODUCT_NAME_SQL = _FILTERED + f"""
SELECT product_name, {_SUM} AS sales FROM filtered WHERE product_name IS NOT NULL GROUP BY product_name"""

SALES_BY_CITY_SQL = _FILTERED + f"""
SELECT city, {_SUM} AS sales FROM filtered WHERE city IS NOT NULL GROUP BY city"""

SALES_BY_CITY_PRODUCT_SQL = _FILTERED + f"""
SELECT city, product_name, {_SUM} AS sales FROM filtered
WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY city, product_name"""

DAILY_SALES_SQL = _FILTERED + f"""
SELECT order_date, {_SUM} AS sales FROM filtered GROUP BY order_date"""

MONTHLY_SALES_SQL = _FILTERED + f"""
SELECT year, month, make_date(year, month, 1) AS date, {_SUM} AS sales FROM filtered
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""

CATEGORY_SALES_FOR_REGION_YEAR_SQL = _WIDE + f"""
SELECT category, {_SUM} AS sales FROM wide
WHERE region = 'West' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND category IS NOT NULL
GROUP BY category"""

_SHARE = """
, agg AS (SELECT {k}, sum(CAST(sales AS DECIMAL(18,4))) AS s FROM filtered WHERE {k} IS NOT NULL GROUP BY {k})
SELECT {k}, CAST(coalesce(s, 0) AS DOUBLE) AS sales,
       CASE WHEN sum(coalesce(s, 0)) OVER () = 0 THEN NULL
            ELSE CAST(coalesce(s, 0) AS DOUBLE) / CAST(sum(coalesce(s, 0)) OVER () AS DOUBLE) END AS share
FROM agg"""

REGION_SALES_SHARE_SQL = _FILTERED + _SHARE.format(k="region")
CATEGORY_SALES_SHARE_SQL = _FILTERED + _SHARE.format(k="category")

TOP_PRODUCT_PER_CITY_SQL = _FILTERED + """
, agg AS (SELECT city, product_name, sum(CAST(sales AS DECIMAL(18,4))) AS s FROM filtered
          WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY city, product_name)
SELECT city, product_name, CAST(coalesce(s, 0) AS DOUBLE) AS sales FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY coalesce(s, 0) DESC, product_name ASC) AS rn FROM agg)
WHERE rn = 1"""

_TOP = """
, agg AS (SELECT {k}, coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS s FROM filtered
          WHERE {k} IS NOT NULL GROUP BY {k})
SELECT CAST(rank AS INTEGER) AS rank, {k}, CAST(s AS DOUBLE) AS sales FROM (
  SELECT *, row_number() OVER (ORDER BY s DESC, {k} ASC) AS rank FROM agg)
WHERE rank <= {n}"""

TOP_PRODUCTS_SQL = _FILTERED + _TOP.format(k="product_name", n=10)
TOP_CITIES_SQL = _FILTERED + _TOP.format(k="city", n=10)
STATES_RANKED_SQL = _FILTERED + _TOP.format(k="state", n=2**62)

HOME_HEADLINE_SQL = _FILTERED + f"""
SELECT {_SUM} AS total_sales,
       '$' || format('{{:,.2f}}', {_SUM}) AS total_sales_text,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS total_products,
       count(DISTINCT customer_id) AS unique_customers
FROM filtered"""

HEADLINE_BY_REGION_YEAR_SQL = _WIDE + f"""
SELECT region, year, {_SUM} AS total_sales, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_id) AS total_products, count(DISTINCT customer_id) AS unique_customers
FROM wide WHERE region IS NOT NULL AND year IS NOT NULL GROUP BY region, year"""

FILTER_OPTIONS_SQL = _WIDE + """
SELECT DISTINCT 'region' AS field, region AS value FROM wide WHERE region IS NOT NULL
UNION SELECT DISTINCT 'state', state FROM wide WHERE state IS NOT NULL
UNION SELECT DISTINCT 'city', city FROM wide WHERE city IS NOT NULL"""

DATE_BOUNDS_SQL = _WIDE + """
SELECT coalesce(min(order_date), DATE '2014-01-01') AS min_date, max(order_date) AS max_date FROM wide"""

_CENTER_KEYS = """
WITH keys AS (
  SELECT lower(code) AS k, code, latitude, longitude FROM state_centers
  UNION ALL SELECT lower(state_name), code, latitude, longitude FROM state_centers)
"""

# Distinct customer states matched by trimmed, case-folded full name or code.
STATE_COORDINATES_SQL = _CENTER_KEYS + """
, states AS (SELECT DISTINCT state FROM dim_customer WHERE state IS NOT NULL)
SELECT s.state, k.code, coalesce(k.latitude, 0.0) AS latitude, coalesce(k.longitude, 0.0) AS longitude
FROM states s LEFT JOIN keys k ON lower(regexp_replace(s.state, '^\\s+|\\s+$', '', 'g')) = k.k"""

# Distinct customer states looked up by their upper-cased first two characters.
STATE_COORDINATES_BY_PREFIX_SQL = """
WITH states AS (SELECT DISTINCT state FROM dim_customer WHERE state IS NOT NULL)
SELECT s.state, upper(substring(s.state, 1, 2)) AS code,
       coalesce(c.latitude, 0.0) AS latitude, coalesce(c.longitude, 0.0) AS longitude
FROM states s LEFT JOIN state_centers c ON upper(substring(s.state, 1, 2)) = c.code"""

SALES_BY_MAP_POINT_SQL = _CENTER_KEYS + ", " + _FILTERED[len("WITH "):] + f"""
, agg AS (SELECT state, {_SUM} AS sales FROM filtered WHERE state IS NOT NULL GROUP BY state)
SELECT a.state, coalesce(k.latitude, 0.0) AS latitude, coalesce(k.longitude, 0.0) AS longitude, a.sales
FROM agg a LEFT JOIN keys k ON lower(regexp_replace(a.state, '^\\s+|\\s+$', '', 'g')) = k.k"""

CUSTOMER_LIFETIME_SQL = _WIDE + f"""
SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month,
       CAST(date_trunc('month', max(order_date)) AS DATE) AS last_month,
       count(DISTINCT date_trunc('month', order_date)) AS active_months, {_SUM} AS total_sales
FROM wide GROUP BY customer_id"""

SUSPECTED_DOUBLE_LOADS_SQL = """
SELECT sales_id, first_sales_id, order_id, order_date, sales FROM (
  SELECT f.*, t.order_date, min(sales_id) OVER (PARTITION BY order_id, product_id, customer_id, ship_mode, sales,
                                                order_date, ship_date) AS first_sales_id
  FROM fact_sales f LEFT JOIN dim_time t ON f.time_id = t.time_id)
WHERE sales_id > first_sales_id"""
