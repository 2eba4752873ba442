"""Reference SQL (DuckDB dialect) for cleaning and profiling the raw lines.

Each constant states what the function of the same name in ``clean`` or
``profile`` returns, over ``order_lines`` registered under its own name.
"""

_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
_TEXT = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
         "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
         "product_name", "sales")
_BUSINESS = ("row_id",) + _TEXT


def _missing(c: str) -> str:
    return f"({c} IS NULL OR CAST({c} AS VARCHAR) IN ({_TOKENS}))"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


_POSTAL = ("CASE WHEN regexp_full_match(postal_code, '[0-9]+(\\.0+)?') "
           "THEN TRY_CAST(regexp_extract(postal_code, '^([0-9]+)', 1) AS BIGINT) END")
_SALES = ("CASE WHEN regexp_full_match(sales, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
          "THEN TRY_CAST(round(TRY_CAST(sales AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) END")
_ANY_MISSING = " OR ".join(_missing(c) for c in _BUSINESS)

# Raw lines with missing-value tokens mapped to null.
SCAN_RAW_LINES_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {_missing(c)} THEN NULL ELSE {c} END AS {c}" for c in _TEXT) + \
    ", file_name, landed_at FROM order_lines"

_PARSED = f"""
WITH parsed AS (
  SELECT *, {_date('order_date')} AS p_order_date, {_date('ship_date')} AS p_ship_date,
         {_POSTAL} AS p_postal_code, {_SALES} AS p_sales, ({_ANY_MISSING}) AS any_missing
  FROM order_lines),
flagged AS (
  SELECT *, (NOT {_missing('order_date')} AND p_order_date IS NULL) AS order_date_bad,
            (NOT {_missing('ship_date')} AND p_ship_date IS NULL) AS ship_date_bad,
            (NOT {_missing('postal_code')} AND p_postal_code IS NULL) AS postal_code_bad,
            (NOT {_missing('sales')} AND p_sales IS NULL) AS sales_bad
  FROM parsed),
classified AS (
  SELECT *, CASE WHEN any_missing THEN 'missing_value' WHEN order_date_bad THEN 'bad_order_date'
                 WHEN ship_date_bad THEN 'bad_ship_date' WHEN postal_code_bad THEN 'bad_postal_code'
                 WHEN sales_bad THEN 'bad_sales' END AS reason
  FROM flagged)
"""

# Typed dates, postal code and sales of every line with failure flags.
PARSE_LINE_FIELDS_SQL = _PARSED + """
SELECT row_id, p_order_date AS order_date, p_ship_date AS ship_date, p_postal_code AS postal_code,
       p_sales AS sales, order_date_bad, ship_date_bad, postal_code_bad, sales_bad, any_missing
FROM classified"""

# Kept lines, typed and date-enriched.
CLEAN_ORDERS_SQL = _PARSED + """
SELECT row_id, order_id, p_order_date AS order_date, p_ship_date AS ship_date, ship_mode, customer_id,
       customer_name, segment, country, city, state, p_postal_code AS postal_code, region, product_id,
       category, sub_category, product_name, p_sales AS sales,
       strftime(p_order_date, '%Y-%m') AS order_month_year, strftime(p_ship_date, '%Y-%m') AS ship_month_year,
       CAST(day(p_order_date) AS INTEGER) AS order_day, CAST(month(p_order_date) AS INTEGER) AS order_month,
       CAST(year(p_order_date) AS INTEGER) AS order_year, CAST(day(p_ship_date) AS INTEGER) AS ship_day,
       CAST(month(p_ship_date) AS INTEGER) AS ship_month, CAST(year(p_ship_date) AS INTEGER) AS ship_year,
       file_name, landed_at
FROM classified WHERE reason IS NULL"""

# Rejected lines with the first reason they fail.
QUARANTINE_REJECTED_LINES_SQL = _PARSED + """
SELECT row_id, file_name, reason FROM classified WHERE reason IS NOT NULL"""

TABLE_SHAPE_SQL = _PARSED + """
SELECT 'raw' AS stage, count(*) AS n_rows, 18 AS n_cols FROM classified
UNION ALL SELECT 'cleaned', count(*), 26 FROM classified WHERE reason IS NULL"""

# The five lines with the smallest row_id.
PREVIEW_LINES_SQL = "SELECT * FROM (" + SCAN_RAW_LINES_SQL + ") ORDER BY row_id LIMIT 5"

ROWS_WITH_NULLS_SQL = "SELECT * FROM (" + SCAN_RAW_LINES_SQL + ") WHERE " + " OR ".join(
    f"{c} IS NULL" for c in _BUSINESS)

NULL_COUNTS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS n_missing FROM order_lines"
    for c in _BUSINESS) + """)
SELECT column_name, n_missing,
       CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS rank FROM c"""

_DESCRIBE_ONE = """
SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM classified)"""

DESCRIBE_NUMERIC_SQL = _PARSED + " UNION ALL ".join(
    _DESCRIBE_ONE.format(name=n, expr=e) for n, e in
    (("row_id", "row_id"), ("postal_code", "p_postal_code"), ("sales", "p_sales")))

_SCANNED_COLUMNS = (("row_id", "bigint"),) + tuple((c, "string") for c in _TEXT) + (
    ("file_name", "string"), ("landed_at", "timestamp"))

COLUMN_INFO_SQL = "WITH s AS (" + SCAN_RAW_LINES_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{t}' AS data_type, count({c}) AS non_null FROM s"
    for i, (c, t) in enumerate(_SCANNED_COLUMNS, start=1))

QUARANTINE_REASONS_BY_FILE_SQL = _PARSED + """
, totals AS (SELECT file_name, count(*) AS lines_read FROM classified GROUP BY file_name)
SELECT c.file_name, c.reason, count(*) AS lines, t.lines_read
FROM classified c JOIN totals t ON c.file_name = t.file_name
WHERE c.reason IS NOT NULL GROUP BY c.file_name, c.reason, t.lines_read"""
