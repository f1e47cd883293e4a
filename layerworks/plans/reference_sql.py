"""Reference SQL (DuckDB dialect) stating what the feed jobs return.

Each constant is one self-contained query over the feeds registered as views under their
names (``customer_feed``, ``order_feed``, ...).  The rules are written directly from their
definitions (join first, then aggregate; count NULLs column by column), independently of the
Spark plans, so comparing the two checks the plans.  Jobs whose output carries the run time
(lineage columns) have no constant here.  DuckDB differs from Spark in a few functions, so:
``upper`` maps 'ß' to 'ẞ' (so 'ß' is replaced by 'SS' first), ``trim`` needs an explicit ' ',
``regexp_replace`` needs the 'g' flag, casts to integer round (``trunc`` first) and sums of
integers are HUGEINT (cast to BIGINT).
"""

from __future__ import annotations

# Plain decimal notation accepted for prices and quantities written as text.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Order time text: date, optional ' '/'T' time with up to 6 fraction digits and 'Z' or offset.
TIMESTAMP = r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?"

CUSTOMER_FEED_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code",
    "country", "source_path", "landed_at",
)
CUSTOMER_FEED_EVOLVED_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "country",
    "loyalty_tier", "preferences", "tags", "source_path", "landed_at",
)
ORDER_FEED_COLUMNS = (
    "order_id", "customer_id", "product_name", "product_category", "unit_price", "quantity", "order_date",
    "order_timestamp", "order_status", "source_path", "landed_at",
)
ORDER_FEED_TYPED_COLUMNS = (
    "order_id", "customer_id", "product_name", "product_category", "unit_price", "quantity", "order_date",
    "order_timestamp", "order_status", "currency", "source_path", "landed_at",
)
SILVER_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "country",
)
SILVER_SALES_COLUMNS = (
    "order_id", "customer_id", "product_name", "product_category", "unit_price", "quantity", "total_amount",
    "order_date", "order_timestamp", "order_status",
)
CUSTOMER_SUMMARY_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "city", "state", "total_orders", "total_spent", "avg_order_value",
)
PRODUCT_SUMMARY_COLUMNS = (
    "product_name", "product_category", "total_orders", "total_quantity", "total_revenue", "avg_unit_price",
)


def _upper_trim(c: str) -> str:
    return f"trim(upper(replace({c}, 'ß', 'SS')), ' ')"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{NUMBER}') THEN trim({c}, ' ') END"


def _timestamp(c: str) -> str:
    t = f"trim({c}, ' ')"

    def part(i: int) -> str:
        return f"regexp_extract({t}, '{TIMESTAMP}', {i})"

    canonical = (
        f"{part(1)} || ' ' || coalesce(nullif({part(2)}, ''), '00:00:00') || '.' || rpad({part(3)}, 6, '0') || "
        f"CASE WHEN {part(4)} IN ('', 'Z') THEN '+00:00' ELSE {part(4)} END"
    )
    return f"CASE WHEN regexp_full_match({t}, '{TIMESTAMP}') THEN TRY_CAST({canonical} AS TIMESTAMPTZ) END"


def silver_sales_select(source: str = "order_feed", extra: str = "") -> str:
    return f"""
SELECT{extra}
  CAST(order_id AS VARCHAR) AS order_id,
  CAST(customer_id AS VARCHAR) AS customer_id,
  {_upper_trim('product_name')} AS product_name,
  {_upper_trim('product_category')} AS product_category,
  TRY_CAST({_num('unit_price')} AS DECIMAL(10,2)) AS unit_price,
  TRY_CAST(trunc(TRY_CAST({_num('quantity')} AS DECIMAL(38,18))) AS INTEGER) AS quantity,
  CAST({_num('unit_price')} AS DOUBLE) * CAST({_num('quantity')} AS DOUBLE) AS total_amount,
  CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
  {_timestamp('order_timestamp')} AS order_timestamp,
  {_upper_trim('order_status')} AS order_status
FROM {source}"""

def silver_typed_sales_select(source: str = "order_feed_typed", extra: str = "") -> str:
    return f"""
SELECT{extra}
  CAST(order_id AS VARCHAR) AS order_id,
  CAST(customer_id AS VARCHAR) AS customer_id,
  {_upper_trim('product_name')} AS product_name,
  {_upper_trim('product_category')} AS product_category,
  CASE WHEN isfinite(unit_price) THEN TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) END AS unit_price,
  quantity,
  unit_price * quantity AS total_amount,
  order_date,
  order_timestamp,
  {_upper_trim('order_status')} AS order_status
FROM {source}"""


def silver_customers_select(source: str = "customer_feed") -> str:
    return f"""
SELECT
  CAST(customer_id AS VARCHAR) AS customer_id,
  {_upper_trim('first_name')} AS first_name,
  {_upper_trim('last_name')} AS last_name,
  lower(trim(email, ' ')) AS email,
  regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
  {_upper_trim('address')} AS address,
  {_upper_trim('city')} AS city,
  {_upper_trim('state')} AS state,
  {_upper_trim('zip_code')} AS zip_code,
  coalesce({_upper_trim('country')}, 'US') AS country
FROM {source}"""

SILVER_SALES_SELECT = silver_sales_select()
SILVER_TYPED_SALES_SELECT = silver_typed_sales_select()
SILVER_CUSTOMERS_SELECT = silver_customers_select()


def silver_ctes(customers: str = "customer_feed", orders: str = "order_feed") -> str:
    return f"silver_sales AS ({silver_sales_select(orders)}), silver_customers AS ({silver_customers_select(customers)})"


SILVER_CTES = silver_ctes()

CUSTOMER_SUMMARY_SELECT = """
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state,
       count(s.order_id) AS total_orders,
       sum(s.total_amount) AS total_spent,
       avg(s.total_amount) AS avg_order_value
FROM silver_customers c LEFT JOIN silver_sales s ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state"""

# The exact mean price, rounded half away from zero to 6 decimals, from the sum in cents.
PRODUCT_SUMMARY_SELECT = """
SELECT product_name, product_category,
       count(order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(total_amount) AS total_revenue,
       CASE WHEN count(unit_price) > 0 THEN CAST(
         CAST(sign(sum(CAST(unit_price * 100 AS HUGEINT))) * ((abs(sum(CAST(unit_price * 100 AS HUGEINT))) * 20000 + count(unit_price)) // (2 * count(unit_price))) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_unit_price
FROM silver_sales
GROUP BY product_name, product_category"""


def _null_cells(columns: tuple[str, ...]) -> str:
    return " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in columns)


def _duplicate_groups(table: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(columns)
    return f"(SELECT count(*) FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols}) g WHERE n > 1)"


def _generic_score(total: str, nulls: str, dups: str) -> str:
    return f"CASE WHEN {total} = 0 THEN 0.0 ELSE greatest(0.0, 1.0 - ({nulls}) / {total} - ({dups}) / {total}) END"


def _generic_row(table: str, columns: tuple[str, ...], label: str) -> str:
    total = f"(SELECT count(*) FROM {table})"
    nulls = f"(SELECT {_null_cells(columns)} FROM {table})"
    dups = _duplicate_groups(table, columns)
    return (
        f"SELECT '{label}' AS table_name, CAST({total} AS BIGINT) AS total_records, CAST({nulls} AS BIGINT) AS null_cells, "
        f"CAST({dups} AS BIGINT) AS duplicate_groups, {_generic_score(total, nulls, dups)} AS quality_score"
    )


def _sales_row(table: str, label: str) -> str:
    return (
        f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS total_records, "
        f"CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amounts, "
        f"CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS zero_quantities, "
        f"CASE WHEN count(*) = 0 THEN 0.0 ELSE greatest(0.0, 1.0 - (count(*) FILTER (WHERE total_amount < 0) + count(*) FILTER (WHERE quantity <= 0)) / count(*)) END AS quality_score "
        f"FROM {table}"
    )


def _gold_row(table: str, columns: tuple[str, ...], label: str) -> str:
    return (
        f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS total_records, CAST({_null_cells(columns)} AS BIGINT) AS null_cells, "
        f"CASE WHEN count(*) = 0 THEN 1.0 ELSE 1.0 - ({_null_cells(columns)}) / count(*) END AS quality_score FROM {table}"
    )


SCAN_PARQUET_SQL = "SELECT * FROM order_feed"
BUSINESS_COLUMNS_SQL = "SELECT * FROM order_feed"
FILTER_NULL_SQL = "SELECT * FROM customer_feed WHERE email IS NULL"
FILTER_NEGATIVE_AMOUNT_SQL = f"WITH s AS ({SILVER_SALES_SELECT}) SELECT * FROM s WHERE total_amount < 0"
FILTER_NONPOSITIVE_QUANTITY_SQL = f"WITH s AS ({SILVER_SALES_SELECT}) SELECT * FROM s WHERE quantity <= 0"
CUSTOMER_SUMMARY_SQL = f"WITH {SILVER_CTES} {CUSTOMER_SUMMARY_SELECT}"
PRODUCT_SUMMARY_SQL = f"WITH {SILVER_CTES} {PRODUCT_SUMMARY_SELECT}"
CUSTOMER_SALES_PAIRS_SQL = f"""WITH {SILVER_CTES}
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state,
       s.order_id, s.product_name, s.quantity, s.total_amount
FROM silver_customers c LEFT JOIN silver_sales s ON c.customer_id = s.customer_id"""
UNMATCHED_SALES_SQL = f"""WITH {SILVER_CTES}
SELECT s.* FROM silver_sales s
WHERE s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = s.customer_id)"""
VALIDATE_SALES_SQL = f"WITH silver_sales AS ({SILVER_SALES_SELECT}) SELECT total_records, negative_amounts, zero_quantities, quality_score FROM ({_sales_row('silver_sales', 'sales')})"
SALES_SCORE_SQL = (
    f"WITH silver_sales AS ({SILVER_SALES_SELECT}), pos_sales AS ({SILVER_TYPED_SALES_SELECT}) "
    f"{_sales_row('silver_sales', 'sales')} UNION ALL {_sales_row('pos_sales', 'pos_sales')}"
)
LATE_ORDER_LINES_SQL = f"""
WITH t AS (SELECT order_id, customer_id, {_timestamp('order_timestamp')} AS order_timestamp, landed_at FROM order_feed)
SELECT order_id, customer_id, order_timestamp, landed_at,
       (epoch_us(landed_at) - epoch_us(order_timestamp)) / 3600000000.0 AS delay_hours
FROM t
WHERE order_timestamp IS NOT NULL AND (epoch_us(landed_at) - epoch_us(order_timestamp)) / 3600000000.0 > 24"""
ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS total_records FROM {t}"
    for t in ("customer_feed", "customer_feed_evolved", "order_feed", "order_feed_typed", "lake_files", "expected_columns")
)
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM order_feed"
    for c in ORDER_FEED_COLUMNS
)
DUPLICATE_GROUPS_SQL = (
    f"SELECT 'customer_feed' AS table_name, CAST({_duplicate_groups('customer_feed', CUSTOMER_FEED_COLUMNS)} AS BIGINT) AS duplicate_groups "
    f"UNION ALL SELECT 'order_feed', CAST({_duplicate_groups('order_feed', ORDER_FEED_COLUMNS)} AS BIGINT)"
)
GENERIC_SCORE_SQL = " UNION ALL ".join(
    _generic_row(t, cols, t)
    for t, cols in (
        ("customer_feed", CUSTOMER_FEED_COLUMNS),
        ("customer_feed_evolved", CUSTOMER_FEED_EVOLVED_COLUMNS),
        ("order_feed", ORDER_FEED_COLUMNS),
        ("order_feed_typed", ORDER_FEED_TYPED_COLUMNS),
    )
)
BRONZE_QUALITY_SQL = (
    f"SELECT 'bronze' AS layer, * FROM ({_generic_row('customer_feed', CUSTOMER_FEED_COLUMNS, 'customers')}) "
    f"UNION ALL SELECT 'bronze', * FROM ({_generic_row('order_feed', ORDER_FEED_COLUMNS, 'sales')})"
)
DUPLICATE_RATE_GATE_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, CAST({_duplicate_groups(t, cols)} AS BIGINT) AS duplicate_groups, "
    f"CAST((SELECT count(*) FROM {t}) AS BIGINT) AS total_records, "
    f"CASE WHEN (SELECT count(*) FROM {t}) = 0 THEN 0.0 ELSE {_duplicate_groups(t, cols)} / (SELECT count(*) FROM {t}) END AS duplicate_rate, "
    f"CASE WHEN (SELECT count(*) FROM {t}) = 0 THEN 0.0 ELSE {_duplicate_groups(t, cols)} / (SELECT count(*) FROM {t}) END <= 0.05 AS passed"
    for t, cols, label in (("customer_feed", CUSTOMER_FEED_COLUMNS, "customers"), ("order_feed", ORDER_FEED_COLUMNS, "sales"))
)
NULL_RATE_GATE_SQL = f"WITH silver_customers AS ({SILVER_CUSTOMERS_SELECT}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_records, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {c} IS NULL)) / count(*) END AS null_rate, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {c} IS NULL)) / count(*) END <= 0.1 AS passed FROM silver_customers"
    for c in SILVER_CUSTOMER_COLUMNS
)
SILVER_QUALITY_SQL = f"""WITH {SILVER_CTES}
SELECT 'silver' AS layer, table_name, total_records, null_cells, duplicate_groups, CAST(NULL AS BIGINT) AS negative_amounts, CAST(NULL AS BIGINT) AS zero_quantities, quality_score
FROM ({_generic_row('silver_customers', SILVER_CUSTOMER_COLUMNS, 'customers')})
UNION ALL
SELECT 'silver', table_name, total_records, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), negative_amounts, zero_quantities, quality_score
FROM ({_sales_row('silver_sales', 'sales')})"""
def gold_ctes(customers: str = "customer_feed", orders: str = "order_feed") -> str:
    return (
        f"{silver_ctes(customers, orders)}, customer_summary AS ({CUSTOMER_SUMMARY_SELECT}), "
        f"product_summary AS ({PRODUCT_SUMMARY_SELECT})"
    )


GOLD_CTES = gold_ctes()
GOLD_QUALITY_SQL = f"""WITH {GOLD_CTES}
SELECT 'gold' AS layer, * FROM ({_gold_row('customer_summary', CUSTOMER_SUMMARY_COLUMNS, 'customer_summary')})
UNION ALL SELECT 'gold', * FROM ({_gold_row('product_summary', PRODUCT_SUMMARY_COLUMNS, 'product_summary')})"""


def report_rows(customers: str = "customer_feed", orders: str = "order_feed") -> str:
    return f"""
SELECT 'bronze' AS layer, table_name, total_records, quality_score FROM ({_generic_row(customers, CUSTOMER_FEED_COLUMNS, 'customers')})
UNION ALL SELECT 'bronze', table_name, total_records, quality_score FROM ({_generic_row(orders, ORDER_FEED_COLUMNS, 'sales')})
UNION ALL SELECT 'silver', table_name, total_records, quality_score FROM ({_generic_row('silver_customers', SILVER_CUSTOMER_COLUMNS, 'customers')})
UNION ALL SELECT 'silver', table_name, total_records, quality_score FROM ({_sales_row('silver_sales', 'sales')})
UNION ALL SELECT 'gold', table_name, total_records, quality_score FROM ({_gold_row('customer_summary', CUSTOMER_SUMMARY_COLUMNS, 'customer_summary')})
UNION ALL SELECT 'gold', table_name, total_records, quality_score FROM ({_gold_row('product_summary', PRODUCT_SUMMARY_COLUMNS, 'product_summary')})"""


_REPORT_ROWS = report_rows()
_TWICE = "customers_twice AS (SELECT * FROM customer_feed UNION ALL SELECT * FROM customer_feed), orders_twice AS (SELECT * FROM order_feed UNION ALL SELECT * FROM order_feed)"
MEDALLION_RERUN_SQL = f"WITH {_TWICE}, {gold_ctes('customers_twice', 'orders_twice')} {report_rows('customers_twice', 'orders_twice')}"
QUALITY_REPORT_SQL = f"""WITH {GOLD_CTES}, report AS ({_REPORT_ROWS})
SELECT layer, table_name, total_records, quality_score, avg(quality_score) OVER () AS overall_score FROM report"""
MEDALLION_RUN_SQL = f"WITH {GOLD_CTES} {_REPORT_ROWS}"
SCORE_GATE_SQL = f"WITH {GOLD_CTES}, report AS ({_REPORT_ROWS}) SELECT layer, table_name, quality_score, quality_score >= 0.8 AS passed FROM report"
NULL_WARNINGS_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{label}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {table} HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for layer, table, label, cols in (
        ("bronze", "customer_feed", "customers", CUSTOMER_FEED_COLUMNS),
        ("bronze", "order_feed", "sales", ORDER_FEED_COLUMNS),
        ("silver", "silver_customers", "customers", SILVER_CUSTOMER_COLUMNS),
        ("gold", "customer_summary", "customer_summary", CUSTOMER_SUMMARY_COLUMNS),
        ("gold", "product_summary", "product_summary", PRODUCT_SUMMARY_COLUMNS),
    )
    for c in cols
)
def _bronze_profile(table: str, cols: tuple[str, ...], label: str) -> str:
    return (
        f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS total_records, "
        f"MAP {{{', '.join(f"'{c}': CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)" for c in cols)}}} AS null_counts, "
        f"CAST({_duplicate_groups(table, cols)} AS BIGINT) AS duplicate_records, 'PASS' AS schema_validation FROM {table}"
    )



BRONZE_JOB_SQL = (
    f"{_bronze_profile('customer_feed', CUSTOMER_FEED_COLUMNS, 'customers')} UNION ALL {_bronze_profile('order_feed', ORDER_FEED_COLUMNS, 'sales')}"
)
VALIDATE_GENERIC_SQL = f"""WITH silver_customers AS ({SILVER_CUSTOMERS_SELECT})
SELECT CAST(count(*) AS BIGINT) AS total_records,
       MAP {{{', '.join(f"'{c}': CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)" for c in SILVER_CUSTOMER_COLUMNS)}}} AS null_counts,
       CAST({_duplicate_groups('silver_customers', SILVER_CUSTOMER_COLUMNS)} AS BIGINT) AS duplicate_records,
       {_generic_score('count(*)', _null_cells(SILVER_CUSTOMER_COLUMNS), _duplicate_groups('silver_customers', SILVER_CUSTOMER_COLUMNS))} AS quality_score
FROM silver_customers"""
INGEST_FILE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, source_path, CAST(count(*) AS BIGINT) AS records, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM {t} GROUP BY source_path"
    for t in ("customer_feed", "customer_feed_evolved", "order_feed", "order_feed_typed")
)
DUPLICATE_ROWS_DETAIL_SQL = f"""
SELECT {', '.join(SILVER_CUSTOMER_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM customer_feed GROUP BY {', '.join(SILVER_CUSTOMER_COLUMNS)} HAVING count(*) > 1"""
LAYER_RECONCILIATION_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS feed_records, CAST(count(*) AS BIGINT) AS bronze_records, CAST(count(*) AS BIGINT) AS silver_records, true AS consistent FROM customer_feed
UNION ALL SELECT 'sales', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), true FROM order_feed"""
_LIVE_TOTALS = """
       CAST(count(*) FILTER (WHERE retired_at IS NULL) AS BIGINT) AS num_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE retired_at IS NULL), 0) AS BIGINT) AS size_in_bytes,
       CASE WHEN count(*) FILTER (WHERE retired_at IS NULL AND record_count IS NULL) > 0 THEN NULL
            ELSE CAST(coalesce(sum(record_count) FILTER (WHERE retired_at IS NULL), 0) AS BIGINT) END AS total_records,
       CASE WHEN count(*) FILTER (WHERE retired_at IS NULL AND date_partition IS NOT NULL) > 0 THEN ['date_partition'] ELSE CAST([] AS VARCHAR[]) END AS partition_columns"""
BRONZE_TABLE_INFO_SQL = f"""
SELECT table_name, 'lake/bronze/' || table_name AS path, partition_columns, num_files, size_in_bytes, total_records
FROM (SELECT table_name, {_LIVE_TOTALS} FROM lake_files WHERE layer = 'bronze' GROUP BY table_name)"""
SILVER_TABLE_STATS_SQL = f"""
WITH t AS (SELECT table_name, {_LIVE_TOTALS} FROM lake_files WHERE layer = 'silver' GROUP BY table_name),
d AS (SELECT substr(table_name, 8) AS table_name, list(column_name ORDER BY ordinal) AS columns
      FROM (SELECT DISTINCT table_name, column_name, ordinal FROM expected_columns WHERE table_name LIKE 'silver.%') GROUP BY 1)
SELECT t.table_name, t.total_records, t.num_files, t.size_in_bytes, t.partition_columns, coalesce(d.columns, CAST([] AS VARCHAR[])) AS columns
FROM t LEFT JOIN d ON t.table_name = d.table_name"""
SMALL_FILE_REPORT_SQL = """
SELECT layer, table_name,
       CAST(count(*) FILTER (WHERE retired_at IS NULL) AS BIGINT) AS num_files,
       CAST(count(*) FILTER (WHERE retired_at IS NULL AND size_bytes < 134217728) AS BIGINT) AS small_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE retired_at IS NULL), 0) AS BIGINT) AS total_bytes,
       CAST(ceil(coalesce(sum(size_bytes) FILTER (WHERE retired_at IS NULL), 0) / 134217728.0) AS BIGINT) AS files_after
FROM lake_files GROUP BY layer, table_name"""
VACUUM_TABLE_SQL = """
SELECT file_id, layer, table_name, file_path, size_bytes, retired_at FROM lake_files
WHERE retired_at IS NOT NULL
  AND retired_at <= (SELECT greatest(max(modified_at), max(retired_at)) FROM lake_files) - INTERVAL 168 HOUR"""
FRESHNESS_CHECK_SQL = """
WITH as_of AS (SELECT max(landed_at) AS t FROM (SELECT landed_at FROM customer_feed UNION ALL SELECT landed_at FROM customer_feed_evolved
                UNION ALL SELECT landed_at FROM order_feed UNION ALL SELECT landed_at FROM order_feed_typed)),
n AS (SELECT 'customer_feed' AS table_name, max(landed_at) AS newest FROM customer_feed
      UNION ALL SELECT 'customer_feed_evolved', max(landed_at) FROM customer_feed_evolved
      UNION ALL SELECT 'order_feed', max(landed_at) FROM order_feed
      UNION ALL SELECT 'order_feed_typed', max(landed_at) FROM order_feed_typed)
SELECT table_name, newest, (epoch_us((SELECT t FROM as_of)) - epoch_us(newest)) / 3600000000.0 AS age_hours,
       coalesce(newest IS NOT NULL AND newest >= (SELECT t FROM as_of) - INTERVAL 24 HOUR, false) AS passed
FROM n"""
MONEY_CAST_SQL = f"SELECT unit_price AS raw_unit_price, TRY_CAST({_num('unit_price')} AS DECIMAL(10,2)) AS unit_price FROM (SELECT DISTINCT unit_price FROM order_feed)"
QUANTITY_CAST_SQL = f"SELECT quantity AS raw_quantity, TRY_CAST(trunc(TRY_CAST({_num('quantity')} AS DECIMAL(38,18))) AS INTEGER) AS quantity FROM (SELECT DISTINCT quantity FROM order_feed)"
LINE_AMOUNT_SQL = f"SELECT unit_price, quantity, CAST({_num('unit_price')} AS DOUBLE) * CAST({_num('quantity')} AS DOUBLE) AS total_amount FROM (SELECT DISTINCT unit_price, quantity FROM order_feed)"
PARSE_DATE_SQL = "SELECT order_date AS raw_order_date, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date FROM (SELECT DISTINCT order_date FROM order_feed)"
PARSE_TIMESTAMP_SQL = f"SELECT order_timestamp AS raw_order_timestamp, {_timestamp('order_timestamp')} AS order_timestamp FROM (SELECT DISTINCT order_timestamp FROM order_feed)"
UPPER_TRIM_SQL = f"SELECT product_name AS raw_product_name, {_upper_trim('product_name')} AS product_name FROM (SELECT DISTINCT product_name FROM order_feed)"
NORMALIZE_EMAIL_SQL = "SELECT email AS raw_email, lower(trim(email, ' ')) AS email FROM (SELECT DISTINCT email FROM customer_feed)"
PHONE_DIGITS_SQL = "SELECT phone AS raw_phone, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM (SELECT DISTINCT phone FROM customer_feed)"
DEFAULT_COUNTRY_SQL = f"SELECT country AS raw_country, coalesce({_upper_trim('country')}, 'US') AS country FROM (SELECT DISTINCT country FROM customer_feed)"
STREAMING_QUALITY_COUNTS_SQL = f"""WITH silver_sales AS ({silver_sales_select(extra=" CAST(landed_at AS DATE) AS landed_date,")})
SELECT landed_date, CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS zero_quantities,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE greatest(0.0, 1.0 - (count(*) FILTER (WHERE total_amount < 0) + count(*) FILTER (WHERE quantity <= 0)) / count(*)) END AS quality_score
FROM silver_sales GROUP BY landed_date"""

_LATEST_ORDER = "(first_name IS NOT NULL) DESC, first_name DESC, (last_name IS NOT NULL) DESC, last_name DESC, (email IS NOT NULL) DESC, email DESC, (phone IS NOT NULL) DESC, phone DESC, (address IS NOT NULL) DESC, address DESC, (city IS NOT NULL) DESC, city DESC, (state IS NOT NULL) DESC, state DESC, (zip_code IS NOT NULL) DESC, zip_code DESC, (country IS NOT NULL) DESC, country DESC, (source_path IS NOT NULL) DESC, source_path DESC"
LATEST_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone, address, city, state, zip_code, country, source_path, landed_at, versions, first_landed FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, {_LATEST_ORDER}) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS versions,
         min(landed_at) OVER (PARTITION BY customer_id) AS first_landed
  FROM customer_feed WHERE customer_id IS NOT NULL) t
WHERE rn = 1"""
