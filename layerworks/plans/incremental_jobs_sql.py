"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`layerworks.plans.incremental_jobs` return."""

from __future__ import annotations

from layerworks.operators.history import TRACKED_COLUMNS
from layerworks.plans.reference_sql import LATE_ORDER_LINES_SQL, SILVER_SALES_COLUMNS, silver_customers_select, silver_sales_select
from layerworks.plans.sales_jobs_sql import CUSTOMER_HISTORY_SQL

DAILY_SALES_SQL = f"""
SELECT order_date, count(*) AS total_lines, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS total_revenue,
  CAST(min(landed) AS DATE) AS first_landed_date, CAST(max(landed) AS DATE) AS last_landed_date
FROM ({silver_sales_select(extra=' landed_at AS landed,')}) GROUP BY order_date"""

_TRACKED = ", ".join(TRACKED_COLUMNS[:-1])


def _latest(value: str, source: str) -> str:
    """The greatest value among each customer's rows of the latest landing time."""
    return f"""(SELECT id, value FROM (SELECT id, landed, {value} AS value FROM {source} WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed DESC, value DESC NULLS LAST) = 1)"""


_FIRST = "(" + silver_customers_select().replace("SELECT", "SELECT customer_id AS id, landed_at AS landed,", 1) + ")"
_LATER = "(SELECT *, customer_id AS id, landed_at AS landed FROM customer_feed_evolved)"

CUSTOMER_UPSERT_SQL = f"""
WITH current AS (SELECT * FROM ({CUSTOMER_HISTORY_SQL}) WHERE is_current),
landings AS (
  SELECT customer_id, max(landed_at) AS updated_at
  FROM (SELECT customer_id, landed_at FROM customer_feed UNION ALL SELECT customer_id, landed_at FROM customer_feed_evolved)
  GROUP BY customer_id
)
SELECT customer_id, {_TRACKED}, zip.value AS zip_code, country,
  tier.value AS loyalty_tier, preferred.value AS preferences, tagged.value AS tags, updated_at
FROM current JOIN landings USING (customer_id)
LEFT JOIN {_latest('zip_code', _FIRST)} zip ON zip.id = customer_id
LEFT JOIN {_latest('loyalty_tier', _LATER)} tier ON tier.id = customer_id
LEFT JOIN {_latest('preferences', _LATER)} preferred ON preferred.id = customer_id
LEFT JOIN {_latest('tags', _LATER)} tagged ON tagged.id = customer_id"""


LATE_LINE_ALERTS_SQL = f"""
SELECT *, CAST(landed_at AS DATE) AS landed_date, count(*) OVER (PARTITION BY CAST(landed_at AS DATE)) AS late_on_date
FROM ({LATE_ORDER_LINES_SQL})"""

USER_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, event_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER near < INTERVAL 6 HOURS THEN 0 ELSE 1 END AS opens FROM seen
  WINDOW near AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT CAST(user_id AS BIGINT) AS user_id, min(ts) AS session_start, max(ts) AS session_end,
  count(DISTINCT event_id) AS total_events, count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM numbered GROUP BY user_id, session"""

_SALES = "(" + silver_sales_select(extra=" date_trunc('month', landed_at) AS month,") + ")"


def _exact_profile(column: str, number: bool) -> str:
    middle = f"CAST(median({column}) AS DOUBLE)" if number else "CAST(NULL AS DOUBLE)"
    return f"""SELECT CAST(m.month AS DATE) AS landed_month, '{column}' AS column_name, count(*) AS total_records,
  count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, {middle} AS median
FROM months m JOIN sales s ON s.month <= m.month GROUP BY m.month"""


#: Exact figures; the stored sketches come close to the last two.
TABLE_PROFILE_SQL = f"WITH sales AS {_SALES}, months AS (SELECT DISTINCT month FROM sales) " + " UNION ALL ".join(
    _exact_profile(c, c in ("unit_price", "quantity", "total_amount")) for c in SILVER_SALES_COLUMNS
)
