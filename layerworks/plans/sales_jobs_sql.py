"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`layerworks.plans.sales_jobs` return."""

from __future__ import annotations

from layerworks.operators.history import TRACKED_COLUMNS
from layerworks.plans.reference_sql import (
    ORDER_FEED_COLUMNS,
    SILVER_SALES_COLUMNS,
    silver_customers_select,
    silver_sales_select,
    silver_typed_sales_select,
)

_LINE = ", ".join(c for c in SILVER_SALES_COLUMNS if c not in ("order_id", "customer_id"))
_KEPT = " order_id AS line_order, customer_id AS line_customer, deliveries, first_landed_at,"


def _merged(feed: str) -> str:
    return f"""SELECT * EXCLUDE (source_path, landed_at), count(*) AS deliveries, min(landed_at) AS first_landed_at
FROM {feed} GROUP BY ALL"""


def _whole(c: str) -> str:
    return f"CASE WHEN isfinite({c}) AND {c} = trunc({c}) THEN TRY_CAST({c} AS BIGINT) END"


CONFORMED_SALES_SQL = f"""
WITH text_lines AS ({_merged('order_feed')}), typed_lines AS ({_merged('order_feed_typed')})
SELECT line_order AS order_id, line_customer AS customer_id, {_LINE}, CAST(NULL AS VARCHAR) AS currency,
  'azure_datalake' AS source, deliveries, first_landed_at
FROM ({silver_sales_select('text_lines', _KEPT)})
UNION ALL
SELECT {_whole('line_order')}, {_whole('line_customer')}, {_LINE}, upper(trim(line_currency, ' ')), 's3', deliveries, first_landed_at
FROM ({silver_typed_sales_select('typed_lines', _KEPT + ' currency AS line_currency,')})"""

COHORT_RETENTION_SQL = f"""
WITH ordered AS (SELECT customer_id, order_date FROM ({CONFORMED_SALES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM ordered GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
  CAST(datediff('month', cohort_month, order_date) AS INTEGER) AS months_after,
  any_value(cohort_customers) AS cohort_customers,
  count(DISTINCT customer_id) AS active_customers,
  count(DISTINCT customer_id) / any_value(cohort_customers) AS retention
FROM ordered JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL"""

_TRACKED = ", ".join(TRACKED_COLUMNS)
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in TRACKED_COLUMNS)
_CHANGED = " OR ".join(f"lag({c}) OVER landed IS DISTINCT FROM {c}" for c in TRACKED_COLUMNS)
_RECORDS = "\nUNION ALL\n".join(
    f"SELECT id, landed, {_TRACKED} FROM ("
    + silver_customers_select(source).replace("SELECT", "SELECT customer_id AS id, landed_at AS landed,", 1)
    + ") WHERE id IS NOT NULL"
    for source in ("customer_feed", "(SELECT *, NULL::VARCHAR AS zip_code FROM customer_feed_evolved)")
)

CUSTOMER_HISTORY_SQL = f"""
WITH records AS ({_RECORDS}),
picked AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY id, landed ORDER BY {_GREATEST}) = 1),
versions AS (
  SELECT * FROM picked WINDOW landed AS (PARTITION BY id ORDER BY landed) QUALIFY lag(id) OVER landed IS NULL OR {_CHANGED}
)
SELECT id AS customer_id, {_TRACKED}, landed AS valid_from,
  lead(landed) OVER (PARTITION BY id ORDER BY landed) AS valid_to,
  lead(landed) OVER (PARTITION BY id ORDER BY landed) IS NULL AS is_current
FROM versions"""

STATE_SALES_AT_ORDER_TIME_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS version FROM history),
sales AS ({silver_sales_select()})
SELECT CAST(date_trunc('month', s.order_timestamp) AS DATE) AS order_month, h.state, count(*) AS total_lines,
  sum(s.total_amount) AS total_revenue
FROM sales s LEFT JOIN numbered h ON s.customer_id = CAST(h.customer_id AS VARCHAR)
  AND (h.valid_from <= s.order_timestamp OR (h.version = 1 AND s.order_timestamp IS NOT NULL))
  AND (s.order_timestamp < h.valid_to OR (h.valid_to IS NULL AND s.order_timestamp IS NOT NULL))
GROUP BY ALL"""

_RAW = ", ".join(f"raw.{c}" for c in ORDER_FEED_COLUMNS)
_UNREADABLE = ", ".join(
    f"CASE WHEN raw.{c} IS NOT NULL AND {c} IS NULL THEN '{c}' END" for c in ("unit_price", "quantity", "order_date", "order_timestamp")
)

SALES_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_RAW}, list_sort(list_filter([{_UNREADABLE},
    CASE WHEN total_amount < 0 THEN 'negative_amount' END,
    CASE WHEN quantity <= 0 THEN 'zero_quantity' END], lambda x: x IS NOT NULL)) AS reasons
  FROM ({silver_sales_select(extra=' order_feed AS raw,')})
) WHERE len(reasons) > 0"""
