"""Reference SQL (DuckDB dialect) for the jobs whose result SQL states exactly.

Each constant is a single query over the raw feeds, registered as views under
their own names (``raw_orders`` and so on).  The tests run these through
DuckDB and compare the results with the Spark jobs; they are an independent
statement of what each job returns, not the way the jobs run.  Parameters are
the jobs' defaults: load time 2024-01-01 00:00:00, calendar 2016-01-01 to
2019-12-31.
"""

from __future__ import annotations

from ordermart.functions.text import NULL_TOKENS, WHITESPACE
from ordermart.plans.profile import NUMBERS, TIMES
from ordermart.schemas import (
    FACT_DECIMALS,
    FEEDS,
    FOREIGN_KEYS,
    STAGING_COLUMNS,
    UNIQUE_KEYS,
    WAREHOUSE_TEXT_LIMITS,
    required_columns,
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
LOAD_TS = "TIMESTAMP '2024-01-01 00:00:00'"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST({s} AS DECIMAL(20,6)) END"


def _ts(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_TIMESTAMP}') THEN TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END"


def _days(end: str, start: str) -> str:
    return f"date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE))"


def _hours(end: str, start: str) -> str:
    return (f"round_even(CAST(date_diff('second', {start}, {end}) AS DOUBLE) / 3600.0 * 100.0, 0) / 100.0")


def _nonneg(x: str) -> str:
    return f"CASE WHEN {x} >= 0 THEN {x} END"


STAGED_CTES = f"""
stg_orders AS (
  SELECT {_nt('order_id')}, {_nt('customer_id')}, {_nt('order_status')},
         {_nt('order_purchase_timestamp')}, {_nt('order_approved_at')},
         {_nt('order_delivered_carrier_date')}, {_nt('order_delivered_customer_date')},
         {_nt('order_estimated_delivery_date')}, _ord
  FROM raw_orders),
stg_items AS (
  SELECT {_nt('order_id')}, {_nt('order_item_id')}, {_nt('product_id')}, {_nt('seller_id')},
         {_nt('shipping_limit_date')}, {_nt('price')}, {_nt('freight_value')}, _ord
  FROM raw_order_items),
stg_customers AS (
  SELECT {_nt('customer_id')}, {_nt('customer_unique_id')}, {_nt('customer_zip_code_prefix')},
         {_nt('customer_city')}, {_nt('customer_state')}, _ord
  FROM raw_customers),
stg_sellers AS (
  SELECT {_nt('seller_id')}, {_nt('seller_zip_code_prefix')}, {_nt('seller_city')}, {_nt('seller_state')}, _ord
  FROM raw_sellers),
stg_geo AS (
  SELECT {_nt('geolocation_zip_code_prefix')}, {_nt('geolocation_lat')}, {_nt('geolocation_lng')},
         {_nt('geolocation_city')}, {_nt('geolocation_state')}, _ord
  FROM raw_geolocation)"""

PARSED_CTES = f"""
parsed_orders AS (
  SELECT _ord, order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS purchased_at,
         {_ts('order_approved_at')} AS approved_at,
         {_ts('order_delivered_carrier_date')} AS carrier_at,
         {_ts('order_delivered_customer_date')} AS delivered_at,
         {_ts('order_estimated_delivery_date')} AS estimated_at
  FROM stg_orders),
measures AS (
  SELECT *,
         {_nonneg(_days('delivered_at', 'approved_at'))} AS delivery_time_days,
         {_nonneg(_days('estimated_at', 'approved_at'))} AS estimated_delivery_time_days,
         {_nonneg(_days('delivered_at', 'estimated_at'))} AS delivery_time_difference_days,
         COALESCE({_days('delivered_at', 'estimated_at')} > 0, false) AS is_late_delivery_flag,
         CAST({_nonneg(_hours('approved_at', 'purchased_at'))} AS DECIMAL(10,2)) AS time_to_approve_hours,
         CAST({_nonneg(_hours('carrier_at', 'approved_at'))} AS DECIMAL(10,2)) AS seller_processing_hours,
         CAST({_nonneg(_hours('delivered_at', 'carrier_at'))} AS DECIMAL(10,2)) AS carrier_shipping_hours
  FROM parsed_orders),
rollup AS (
  SELECT order_id,
         CAST(count(order_item_id) AS INTEGER) AS item_count,
         TRY_CAST(round(sum(COALESCE({_num('price')}, 0)), 2) AS DECIMAL(10,2)) AS total_price,
         TRY_CAST(round(sum(COALESCE({_num('freight_value')}, 0)), 2) AS DECIMAL(10,2)) AS total_freight_value,
         arg_min(seller_id, _ord) FILTER (WHERE seller_id IS NOT NULL) AS seller_id
  FROM stg_items WHERE order_id IS NOT NULL GROUP BY order_id)"""

DIM_CTES = f"""
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(isodow(d) AS SMALLINT) AS day_of_week, strftime(d, '%A') AS day_name,
         CAST(day(d) AS SMALLINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
         CAST(week(d) AS SMALLINT) AS week_of_year, strftime(d, '%B') AS month_name,
         CAST(month(d) AS SMALLINT) AS month_number, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(year(d) AS INTEGER) AS year, isodow(d) IN (6, 7) AS is_weekend,
         isodow(d) NOT IN (6, 7) AS is_weekday
  FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS d)),
geo_map AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         {_strip('lower(geolocation_city)')} AS city,
         {_strip('upper(geolocation_state)')} AS state
  FROM stg_geo WHERE geolocation_zip_code_prefix IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY _ord) = 1),
last_customers AS (
  SELECT * FROM stg_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord DESC) = 1),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY c.customer_id NULLS FIRST) AS INTEGER) AS customer_key,
         c.customer_id, c.customer_unique_id,
         COALESCE(c.customer_zip_code_prefix, 'None') AS customer_zip_code_prefix,
         COALESCE(g.city, 'Unknown') AS customer_city, COALESCE(g.state, 'NA') AS customer_state,
         CAST(NULL AS VARCHAR) AS customer_state_name, CAST(NULL AS VARCHAR) AS customer_region,
         {LOAD_TS} AS effective_start_date, CAST(NULL AS TIMESTAMP) AS effective_end_date,
         true AS is_current
  FROM last_customers c LEFT JOIN geo_map g
    ON g.zip_code_prefix = COALESCE(c.customer_zip_code_prefix, 'None')),
last_sellers AS (
  SELECT * FROM stg_sellers
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _ord DESC) = 1),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY s.seller_id NULLS FIRST) AS INTEGER) AS seller_key,
         s.seller_id, COALESCE(s.seller_zip_code_prefix, 'None') AS seller_zip_code_prefix,
         COALESCE(g.city, 'Unknown') AS seller_city, COALESCE(g.state, 'NA') AS seller_state,
         CAST(NULL AS VARCHAR) AS seller_state_name, CAST(NULL AS VARCHAR) AS seller_region,
         {LOAD_TS} AS effective_start_date, CAST(NULL AS TIMESTAMP) AS effective_end_date,
         true AS is_current
  FROM last_sellers s LEFT JOIN geo_map g
    ON g.zip_code_prefix = COALESCE(s.seller_zip_code_prefix, 'None'))"""

FACT_CTE = f"""
fact_order_delivery AS (
  SELECT CAST(row_number() OVER (ORDER BY m.order_id, m._ord) AS BIGINT) AS order_delivery_key,
         m.order_id,
         dp.date_key AS purchase_date_key, da.date_key AS approved_date_key,
         dc.date_key AS delivered_carrier_date_key, dd.date_key AS delivered_customer_date_key,
         de.date_key AS estimated_delivery_date_key,
         CAST(COALESCE(cu.customer_key, -1) AS INTEGER) AS customer_key,
         CAST(COALESCE(se.seller_key, -1) AS INTEGER) AS seller_key,
         m.order_status, m.delivery_time_days, m.estimated_delivery_time_days,
         m.delivery_time_difference_days, m.is_late_delivery_flag, m.time_to_approve_hours,
         m.seller_processing_hours, m.carrier_shipping_hours, r.item_count, r.total_freight_value,
         r.total_price, CAST(1 AS SMALLINT) AS order_count, {LOAD_TS} AS dw_load_timestamp
  FROM measures m JOIN rollup r ON r.order_id = m.order_id
  LEFT JOIN dim_date dp ON dp.full_date = CAST(m.purchased_at AS DATE)
  LEFT JOIN dim_date da ON da.full_date = CAST(m.approved_at AS DATE)
  LEFT JOIN dim_date dc ON dc.full_date = CAST(m.carrier_at AS DATE)
  LEFT JOIN dim_date dd ON dd.full_date = CAST(m.delivered_at AS DATE)
  LEFT JOIN dim_date de ON de.full_date = CAST(m.estimated_at AS DATE)
  LEFT JOIN dim_customer cu ON cu.customer_id = m.customer_id AND cu.is_current
  LEFT JOIN dim_seller se ON se.seller_id = r.seller_id AND se.is_current)"""

WAREHOUSE = f"WITH {STAGED_CTES},{PARSED_CTES},{DIM_CTES},{FACT_CTE}\n"


def _check_count(name: str, where: str) -> str:
    return WAREHOUSE + f"SELECT '{name}' AS name, CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, " \
        f"CAST(count(*) AS BIGINT) AS found FROM fact_order_delivery WHERE {where}"


PARSE_ITEM_MONEY = f"WITH {STAGED_CTES}\n" \
    f"SELECT _ord, order_id, {_num('price')} AS price_amount, {_num('freight_value')} AS freight_amount FROM stg_items"

PARSE_ORDER_TIMESTAMPS = f"WITH {STAGED_CTES},{PARSED_CTES}\n" \
    "SELECT _ord, order_id, purchased_at, approved_at, carrier_at, delivered_at, estimated_at FROM parsed_orders"

NORMALIZE_GEO_TEXT = f"WITH {STAGED_CTES}\n" \
    f"SELECT _ord, geolocation_zip_code_prefix AS zip_code_prefix, {_strip('lower(geolocation_city)')} AS city, " \
    f"{_strip('upper(geolocation_state)')} AS state FROM stg_geo"

ITEM_ROLLUP = f"WITH {STAGED_CTES},{PARSED_CTES}\nSELECT * FROM rollup"

DELIVERY_MEASURES = f"WITH {STAGED_CTES},{PARSED_CTES}\n" \
    "SELECT _ord, order_id, delivery_time_days, estimated_delivery_time_days, delivery_time_difference_days, " \
    "is_late_delivery_flag, time_to_approve_hours, seller_processing_hours, carrier_shipping_hours FROM measures"

ORDER_COST_AND_LATENESS = f"WITH {STAGED_CTES},{PARSED_CTES}\n" \
    "SELECT m.order_id, r.item_count, r.total_price, r.total_freight_value, r.seller_id, m.delivery_time_days, " \
    "m.delivery_time_difference_days, m.is_late_delivery_flag FROM measures m JOIN rollup r ON r.order_id = m.order_id"

BUILD_DIM_DATE = f"WITH {DIM_CTES.split('geo_map AS')[0].rstrip().rstrip(',')}\nSELECT * FROM dim_date ORDER BY date_key"

PREVIEW_ROWS = f"WITH {DIM_CTES.split('geo_map AS')[0].rstrip().rstrip(',')}\n" \
    "SELECT * FROM dim_date ORDER BY date_key LIMIT 10"

BUILD_GEO_MAP = f"WITH {STAGED_CTES},{DIM_CTES}\nSELECT * FROM geo_map"

LATEST_CUSTOMER_ROWS = f"WITH {STAGED_CTES},{DIM_CTES}\n" \
    "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, _ord " \
    "FROM last_customers"

SURROGATE_KEYS = f"WITH {STAGED_CTES}\n" \
    "SELECT seller_id, CAST(row_number() OVER (ORDER BY seller_id NULLS FIRST) AS INTEGER) AS seller_key " \
    "FROM (SELECT DISTINCT seller_id FROM stg_sellers)"

BUILD_DIM_CUSTOMER = f"WITH {STAGED_CTES},{DIM_CTES}\nSELECT * FROM dim_customer"

BUILD_DIM_SELLER = f"WITH {STAGED_CTES},{DIM_CTES}\nSELECT * FROM dim_seller"

DATE_KEY_LOOKUP = WAREHOUSE + """SELECT m._ord, m.order_id,
  dp.date_key AS purchase_date_key, da.date_key AS approved_date_key,
  dc.date_key AS delivered_carrier_date_key, dd.date_key AS delivered_customer_date_key,
  de.date_key AS estimated_delivery_date_key
FROM parsed_orders m
  LEFT JOIN dim_date dp ON dp.full_date = CAST(m.purchased_at AS DATE)
  LEFT JOIN dim_date da ON da.full_date = CAST(m.approved_at AS DATE)
  LEFT JOIN dim_date dc ON dc.full_date = CAST(m.carrier_at AS DATE)
  LEFT JOIN dim_date dd ON dd.full_date = CAST(m.delivered_at AS DATE)
  LEFT JOIN dim_date de ON de.full_date = CAST(m.estimated_at AS DATE)"""

ENTITY_KEY_LOOKUP = WAREHOUSE + "SELECT order_id, customer_key, seller_key FROM fact_order_delivery"

BUILD_FACT_ORDER_DELIVERY = WAREHOUSE + "SELECT * FROM fact_order_delivery"

UNMATCHED_ORDERS_AND_ITEMS = f"WITH {STAGED_CTES}\n" + """
SELECT DISTINCT order_id, 'order_without_items' AS side, CAST(0 AS BIGINT) AS lines FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_items i WHERE i.order_id = o.order_id)
UNION ALL
SELECT order_id, 'items_without_order' AS side, CAST(count(*) AS BIGINT) AS lines FROM stg_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
GROUP BY order_id"""

UNKNOWN_LOCATION_ENTITIES = f"WITH {STAGED_CTES},{DIM_CTES}\n" + """
SELECT 'customer' AS entity, customer_id AS entity_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_zip_code_prefix IN (SELECT zip_code_prefix FROM geo_map) AS zip_in_geo
FROM dim_customer WHERE customer_city = 'Unknown'
UNION ALL
SELECT 'seller', seller_id, seller_zip_code_prefix,
       seller_zip_code_prefix IN (SELECT zip_code_prefix FROM geo_map)
FROM dim_seller WHERE seller_city = 'Unknown'"""

CONSTRAINT_RANGE = f"WITH {DIM_CTES.split('geo_map AS')[0].rstrip().rstrip(',')}\n" + """
SELECT 'day_of_week' AS column_name, 1 AS low, 7 AS high, count(*) FILTER (WHERE day_of_week NOT BETWEEN 1 AND 7) AS violations FROM dim_date
UNION ALL SELECT 'day_of_month', 1, 31, count(*) FILTER (WHERE day_of_month NOT BETWEEN 1 AND 31) FROM dim_date
UNION ALL SELECT 'day_of_year', 1, 366, count(*) FILTER (WHERE day_of_year NOT BETWEEN 1 AND 366) FROM dim_date
UNION ALL SELECT 'week_of_year', 1, 53, count(*) FILTER (WHERE week_of_year NOT BETWEEN 1 AND 53) FROM dim_date
UNION ALL SELECT 'month_number', 1, 12, count(*) FILTER (WHERE month_number NOT BETWEEN 1 AND 12) FROM dim_date
UNION ALL SELECT 'quarter', 1, 4, count(*) FILTER (WHERE quarter NOT BETWEEN 1 AND 4) FROM dim_date"""

# Checks

COUNT_FACT_VS_STAGING_ORDERS = WAREHOUSE + """, c AS (
  SELECT (SELECT count(DISTINCT order_id) FROM fact_order_delivery) AS dwh_count,
         (SELECT count(DISTINCT o.order_id) FROM stg_orders o
           WHERE o.order_id IN (SELECT order_id FROM stg_items)) AS staging_count)
SELECT 'count_fact_vs_staging_orders' AS name, CASE WHEN dwh_count = staging_count THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(dwh_count AS BIGINT) AS dwh_count, CAST(staging_count AS BIGINT) AS staging_count FROM c"""

COUNT_DIM_CUSTOMER_VS_STAGING = WAREHOUSE + """, c AS (
  SELECT (SELECT count(*) FROM dim_customer WHERE is_current) AS dwh_count,
         (SELECT count(DISTINCT customer_id) FROM stg_customers) AS staging_count)
SELECT 'count_dim_customer_vs_staging' AS name, CASE WHEN dwh_count = staging_count THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(dwh_count AS BIGINT) AS dwh_count, CAST(staging_count AS BIGINT) AS staging_count FROM c"""

COUNT_DIM_SELLER_VS_STAGING = WAREHOUSE + """, c AS (
  SELECT (SELECT count(*) FROM dim_seller WHERE is_current) AS dwh_count,
         (SELECT count(DISTINCT seller_id) FROM stg_sellers) AS staging_count)
SELECT 'count_dim_seller_vs_staging' AS name, CASE WHEN dwh_count = staging_count THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(dwh_count AS BIGINT) AS dwh_count, CAST(staging_count AS BIGINT) AS staging_count FROM c"""

AGG_FACT_VS_STAGING_ITEMS = WAREHOUSE + f""", loaded AS (
  SELECT * FROM stg_items WHERE order_id IN (SELECT order_id FROM fact_order_delivery)),
d AS (SELECT COALESCE(sum(total_price), 0) AS p, COALESCE(sum(total_freight_value), 0) AS f,
             COALESCE(sum(item_count), 0) AS n FROM fact_order_delivery),
s AS (SELECT COALESCE(sum(COALESCE({_num('price')}, 0)), 0) AS p,
             COALESCE(sum(COALESCE({_num('freight_value')}, 0)), 0) AS f, count(*) AS n FROM loaded),
v AS (
  SELECT 1 AS o, 'total_price' AS metric, CAST(round(d.p, 2) AS DECIMAL(38,2)) AS dwh_value,
         CAST(round(s.p, 2) AS DECIMAL(38,2)) AS staging_value FROM d, s
  UNION ALL SELECT 2, 'total_freight_value', CAST(round(d.f, 2) AS DECIMAL(38,2)),
         CAST(round(s.f, 2) AS DECIMAL(38,2)) FROM d, s
  UNION ALL SELECT 3, 'item_count', CAST(d.n AS DECIMAL(38,2)), CAST(s.n AS DECIMAL(38,2)) FROM d, s)
SELECT metric, dwh_value, staging_value,
       CASE WHEN abs(dwh_value - staging_value) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM v ORDER BY o"""

KEY_NULL_PURCHASE_DATE = _check_count("key_null_purchase_date", "purchase_date_key IS NULL")
KEY_NULL_ESTIMATED_DATE = _check_count("key_null_estimated_date", "estimated_delivery_date_key IS NULL")
KEY_NULL_CUSTOMER = WAREHOUSE + "SELECT 'key_null_customer' AS name, CASE WHEN count(*) = 0 THEN 'PASS' " \
    "ELSE 'WARNING' END AS status, CAST(count(*) AS BIGINT) AS found FROM fact_order_delivery WHERE customer_key IS NULL"
KEY_NULL_SELLER = WAREHOUSE + "SELECT 'key_null_seller' AS name, CASE WHEN count(*) = 0 THEN 'PASS' " \
    "ELSE 'WARNING' END AS status, CAST(count(*) AS BIGINT) AS found FROM fact_order_delivery WHERE seller_key IS NULL"
KEY_UNKNOWN_CUSTOMER = WAREHOUSE + "SELECT 'key_unknown_customer' AS name, 'INFO' AS status, " \
    "CAST(count(*) AS BIGINT) AS found FROM fact_order_delivery WHERE customer_key = -1"
KEY_UNKNOWN_SELLER = WAREHOUSE + "SELECT 'key_unknown_seller' AS name, 'INFO' AS status, " \
    "CAST(count(*) AS BIGINT) AS found FROM fact_order_delivery WHERE seller_key = -1"
KEY_ORPHAN_CUSTOMER = _check_count(
    "key_orphan_customer",
    "customer_key IS NOT NULL AND customer_key <> -1 AND customer_key NOT IN (SELECT customer_key FROM dim_customer)")
KEY_ORPHAN_SELLER = _check_count(
    "key_orphan_seller",
    "seller_key IS NOT NULL AND seller_key <> -1 AND seller_key NOT IN (SELECT seller_key FROM dim_seller)")
KEY_ORPHAN_APPROVED_DATE = _check_count(
    "key_orphan_approved_date",
    "approved_date_key IS NOT NULL AND approved_date_key <> -1 AND approved_date_key NOT IN (SELECT date_key FROM dim_date)")
DUPLICATE_CURRENT_CUSTOMERS = WAREHOUSE + "SELECT customer_id, count(*) AS row_count FROM dim_customer " \
    "WHERE is_current GROUP BY customer_id HAVING count(*) > 1"
DUPLICATE_CURRENT_SELLERS = WAREHOUSE + "SELECT seller_id, count(*) AS row_count FROM dim_seller " \
    "WHERE is_current GROUP BY seller_id HAVING count(*) > 1"
DUPLICATE_FACT_ORDERS = WAREHOUSE + "SELECT order_id, count(*) AS row_count FROM fact_order_delivery " \
    "GROUP BY order_id HAVING count(*) > 1"
RULE_NEGATIVE_DELIVERY_TIME = WAREHOUSE + "SELECT order_id, delivery_time_days FROM fact_order_delivery " \
    "WHERE delivery_time_days < 0"
RULE_NEGATIVE_PROCESSING_HOURS = WAREHOUSE + "SELECT order_id, seller_processing_hours FROM fact_order_delivery " \
    "WHERE seller_processing_hours < 0"
RULE_NEGATIVE_SHIPPING_HOURS = WAREHOUSE + "SELECT order_id, carrier_shipping_hours FROM fact_order_delivery " \
    "WHERE carrier_shipping_hours < 0"
RULE_NEGATIVE_APPROVE_HOURS = WAREHOUSE + "SELECT order_id, time_to_approve_hours FROM fact_order_delivery " \
    "WHERE time_to_approve_hours < 0"
RULE_APPROVED_BEFORE_PURCHASE = WAREHOUSE + """SELECT f.order_id, p.full_date AS purchase_date, a.full_date AS approved_date
FROM fact_order_delivery f JOIN dim_date p ON p.date_key = f.purchase_date_key
JOIN dim_date a ON a.date_key = f.approved_date_key WHERE a.full_date < p.full_date"""
RULE_CARRIER_BEFORE_APPROVED = WAREHOUSE + """SELECT f.order_id, a.full_date AS approved_date, c.full_date AS carrier_date
FROM fact_order_delivery f JOIN dim_date a ON a.date_key = f.approved_date_key
JOIN dim_date c ON c.date_key = f.delivered_carrier_date_key WHERE c.full_date < a.full_date"""
RULE_NEGATIVE_TOTAL_PRICE = WAREHOUSE + "SELECT order_id, total_price FROM fact_order_delivery WHERE total_price < 0"
RULE_DISTINCT_ORDER_STATUSES = WAREHOUSE + "SELECT DISTINCT order_status FROM fact_order_delivery " \
    "ORDER BY order_status NULLS LAST"
NULL_ORDER_STATUS = _check_count("null_order_status", "order_status IS NULL")
NULL_ITEM_COUNT = _check_count("null_item_count", "item_count IS NULL OR item_count <= 0")
NULL_TOTAL_PRICE = _check_count("null_total_price", "total_price IS NULL")
NULL_TOTAL_FREIGHT = _check_count("null_total_freight", "total_freight_value IS NULL")

# Reports

MONTHLY_DELIVERY_PERFORMANCE = WAREHOUSE + """SELECT d.year, d.month_number,
  CAST(sum(f.order_count) AS BIGINT) AS orders,
  count(f.delivered_customer_date_key) AS delivered_orders,
  count(*) FILTER (WHERE f.is_late_delivery_flag) AS late_orders,
  CASE WHEN count(f.delivered_customer_date_key) > 0
       THEN count(*) FILTER (WHERE f.is_late_delivery_flag) / count(f.delivered_customer_date_key) END AS late_share,
  avg(f.delivery_time_days) AS avg_delivery_time_days,
  CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_delivery f JOIN dim_date d ON d.date_key = f.purchase_date_key
GROUP BY d.year, d.month_number"""

LATE_RATE_BY_CUSTOMER_STATE = WAREHOUSE + """SELECT c.customer_state, count(*) AS orders,
  count(*) FILTER (WHERE f.is_late_delivery_flag) AS late_orders,
  count(*) FILTER (WHERE f.is_late_delivery_flag) / count(*) AS late_share,
  avg(f.delivery_time_days) AS avg_delivery_time_days
FROM fact_order_delivery f LEFT JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
GROUP BY c.customer_state"""

SELLER_DELIVERY_SCORECARD = WAREHOUSE + """SELECT f.seller_key, s.seller_id, count(*) AS orders,
  count(*) FILTER (WHERE f.is_late_delivery_flag) AS late_orders,
  avg(CAST(f.seller_processing_hours AS DOUBLE)) AS avg_seller_processing_hours,
  avg(CAST(f.carrier_shipping_hours AS DOUBLE)) AS avg_carrier_shipping_hours,
  CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
FROM fact_order_delivery f LEFT JOIN dim_seller s ON s.seller_key = f.seller_key AND s.is_current
GROUP BY f.seller_key, s.seller_id"""

TOP_LATE_SELLERS = WAREHOUSE + """, per AS (
  SELECT f.seller_key, s.seller_id, count(*) FILTER (WHERE f.is_late_delivery_flag) AS late_orders, count(*) AS orders
  FROM fact_order_delivery f LEFT JOIN dim_seller s ON s.seller_key = f.seller_key AND s.is_current
  WHERE f.seller_key <> -1 GROUP BY f.seller_key, s.seller_id HAVING count(*) FILTER (WHERE f.is_late_delivery_flag) >= 1)
SELECT CAST(row_number() OVER (ORDER BY late_orders DESC, seller_id NULLS LAST, seller_key) AS INTEGER) AS rank,
       seller_id, late_orders, orders
FROM per ORDER BY rank LIMIT 10"""

WEEKDAY_PURCHASE_PROFILE = WAREHOUSE + """SELECT d.day_of_week, d.day_name, d.is_weekend, count(*) AS orders,
  count(*) FILTER (WHERE f.is_late_delivery_flag) AS late_orders,
  avg(CAST(f.time_to_approve_hours AS DOUBLE)) AS avg_time_to_approve_hours
FROM fact_order_delivery f JOIN dim_date d ON d.date_key = f.purchase_date_key
GROUP BY d.day_of_week, d.day_name, d.is_weekend"""

REPEAT_BUYERS = WAREHOUSE + """SELECT c.customer_unique_id, count(*) AS orders,
  min(d.full_date) AS first_purchase_date, max(d.full_date) AS last_purchase_date,
  CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_spent
FROM fact_order_delivery f JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
LEFT JOIN dim_date d ON d.date_key = f.purchase_date_key
WHERE f.customer_key <> -1
GROUP BY c.customer_unique_id HAVING count(*) >= 2"""

LATE_RATE_BY_ROUTE = WAREHOUSE + """SELECT s.seller_state, c.customer_state, count(*) AS orders,
  count(f.delivered_customer_date_key) AS delivered_orders,
  count(*) FILTER (WHERE f.is_late_delivery_flag) AS late_orders,
  CASE WHEN count(f.delivered_customer_date_key) > 0
       THEN count(*) FILTER (WHERE f.is_late_delivery_flag) / count(f.delivered_customer_date_key) END AS late_share
FROM fact_order_delivery f
LEFT JOIN dim_seller s ON s.seller_key = f.seller_key AND s.is_current
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
GROUP BY s.seller_state, c.customer_state"""

DELIVERY_ESTIMATE_ACCURACY = WAREHOUSE + """, j AS (
  SELECT p.year, p.month_number, date_diff('day', e.full_date, d.full_date) AS err
  FROM fact_order_delivery f
  JOIN dim_date p ON p.date_key = f.purchase_date_key
  JOIN dim_date d ON d.date_key = f.delivered_customer_date_key
  JOIN dim_date e ON e.date_key = f.estimated_delivery_date_key)
SELECT year, month_number, count(*) AS delivered_orders,
  count(*) FILTER (WHERE err < 0) AS early_orders, count(*) FILTER (WHERE err = 0) AS on_day_orders,
  count(*) FILTER (WHERE err > 0) AS late_orders, avg(CAST(err AS DOUBLE)) AS avg_days_vs_estimate
FROM j GROUP BY year, month_number"""

FREIGHT_RATIO_BY_CUSTOMER_STATE = WAREHOUSE + """, a AS (
  SELECT c.customer_state, count(*) AS orders, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_price,
         CAST(sum(f.total_freight_value) AS DECIMAL(20,2)) AS total_freight_value
  FROM fact_order_delivery f LEFT JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
  GROUP BY c.customer_state)
SELECT customer_state, orders, total_price, total_freight_value,
  CASE WHEN total_price + total_freight_value <> 0
       THEN CAST(total_freight_value AS DOUBLE) / CAST(total_price + total_freight_value AS DOUBLE) END AS freight_ratio
FROM a"""

def _not_null_sql() -> str:
    parts = []
    for table in ("dim_date", "dim_customer", "dim_seller", "fact_order_delivery"):
        for c in required_columns(table):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {table}")
    return WAREHOUSE + "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for table, keys in UNIQUE_KEYS:
        cols = ", ".join(keys)
        cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
                     f"CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} WHERE {cond} "
                     f"GROUP BY {cols} HAVING count(*) > 1)), 0) AS BIGINT) AS duplicate_rows")
    return WAREHOUSE + "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, '{ref}' AS ref_table, CAST(count(*) AS BIGINT) AS violations "
             f"FROM fact_order_delivery WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {key} FROM {ref})"
             for c, ref, key in FOREIGN_KEYS]
    return WAREHOUSE + "\nUNION ALL\n".join(parts)


def _fits_sql() -> str:
    staged_names = {"stg_orders": "stg_orders", "stg_order_items": "stg_items", "stg_customers": "stg_customers",
                    "stg_sellers": "stg_sellers", "stg_geolocation": "stg_geo"}
    parts = []
    for table, limits in list(STAGING_COLUMNS.items()) + list(WAREHOUSE_TEXT_LIMITS.items()):
        source = staged_names.get(table, table)
        for c, n in limits.items():
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
                         f"CAST(count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS BIGINT) AS too_long "
                         f"FROM {source}")
    for c in FACT_DECIMALS:
        parts.append(f"SELECT 'fact_order_delivery', '{c}', CAST(NULL AS INTEGER), "
                     f"CAST(count(*) FILTER (WHERE abs({c}) >= 100000000) AS BIGINT) FROM fact_order_delivery")
    # Totals before they are narrowed to the fact's type.
    return WAREHOUSE.replace(", 2) AS DECIMAL(10,2)) AS total", ", 2) AS DECIMAL(38,2)) AS total") + "\nUNION ALL\n".join(parts)


CONSTRAINT_NOT_NULL = _not_null_sql()
CONSTRAINT_UNIQUE = _unique_sql()
CONSTRAINT_FOREIGN_KEY = _foreign_key_sql()
CONSTRAINT_FITS = _fits_sql()

ORDER_STATUS_BY_MONTH = WAREHOUSE + """, per AS (
  SELECT d.year, d.month_number, f.order_status, count(*) AS orders
  FROM fact_order_delivery f JOIN dim_date d ON d.date_key = f.purchase_date_key
  GROUP BY d.year, d.month_number, f.order_status)
SELECT year, month_number, order_status, orders,
  orders / sum(orders) OVER (PARTITION BY year, month_number) AS share
FROM per"""

PRODUCT_CTES = f"""
stg_products AS (
  SELECT {_nt('product_id')}, {_nt('product_category_name')}, {_nt('product_weight_g')}, _ord FROM raw_products),
stg_categories AS (
  SELECT {_nt('product_category_name')}, {_nt('product_category_name_english')}, _ord FROM raw_category_names),
english AS (
  SELECT {_strip('lower(product_category_name)')} AS name, product_category_name_english AS english
  FROM stg_categories QUALIFY row_number() OVER (PARTITION BY name ORDER BY _ord DESC) = 1),
product AS (
  SELECT product_id, {_strip('lower(product_category_name)')} AS name, {_num('product_weight_g')} AS g
  FROM stg_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord DESC) = 1)"""

CATEGORY_DELIVERY_REPORT = WAREHOUSE + f""", {PRODUCT_CTES}, line AS (
  SELECT i.order_id, COALESCE({_num('i.price')}, 0) AS price, COALESCE({_num('i.freight_value')}, 0) AS freight, p.g,
         CASE WHEN COALESCE(p.name, '') = '' THEN 'unknown' ELSE COALESCE(e.english, p.name) END AS category,
         f.is_late_delivery_flag AS late, f.delivery_time_days AS days,
         row_number() OVER (PARTITION BY i.order_id, category) = 1 AS first_line
  FROM stg_items i JOIN (
    SELECT * FROM fact_order_delivery QUALIFY row_number() OVER (
      PARTITION BY order_id ORDER BY is_late_delivery_flag DESC, delivery_time_days DESC NULLS LAST) = 1) f ON f.order_id = i.order_id
  LEFT JOIN product p ON p.product_id = i.product_id LEFT JOIN english e ON e.name = p.name)
SELECT category, count(*) AS lines, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE late) AS late_orders,
  count(DISTINCT order_id) FILTER (WHERE late) / count(DISTINCT order_id) AS late_share,
  avg(days) FILTER (WHERE first_line) AS avg_delivery_time_days,
  CAST(round(sum(price), 2) AS DECIMAL(20,2)) AS revenue, CAST(round(sum(freight), 2) AS DECIMAL(20,2)) AS freight,
  CAST(sum(freight) FILTER (WHERE g > 0) AS DOUBLE) / CAST(sum(g) FILTER (WHERE g > 0) AS DOUBLE) * 1000
    AS freight_per_kg
FROM line GROUP BY category"""

LATE_DELIVERY_CAUSES = WAREHOUSE + f""", late AS (
  SELECT d.year, d.month_number, {_days('m.delivered_at', 'm.estimated_at')} AS days_late, m.carrier_at,
    (SELECT min({_ts('i.shipping_limit_date')}) FROM stg_items i WHERE i.order_id = f.order_id) AS deadline
  FROM fact_order_delivery f JOIN measures m ON m.order_id = f.order_id
  JOIN dim_date d ON d.date_key = f.purchase_date_key WHERE f.is_late_delivery_flag)
SELECT year, month_number,
  CASE WHEN carrier_at IS NULL OR deadline IS NULL THEN 'unknown' WHEN carrier_at > deadline THEN 'seller'
       ELSE 'carrier' END AS cause,
  count(*) AS late_orders, count(*) / sum(count(*)) OVER (PARTITION BY year, month_number) AS share,
  avg(days_late) AS avg_days_late
FROM late GROUP BY year, month_number, cause"""

DAILY_ORDER_BACKLOG = WAREHOUSE + f""", o AS (
  SELECT CAST(purchased_at AS DATE) AS p, CAST(approved_at AS DATE) AS a, CAST(carrier_at AS DATE) AS c,
         CAST(delivered_at AS DATE) AS d, CAST(estimated_at AS DATE) AS e
  FROM parsed_orders
  WHERE COALESCE({_strip('lower(order_status)')}, '') NOT IN ('canceled', 'unavailable'))
SELECT full_date, count(p) AS open_orders,
  count(p) FILTER (WHERE NOT COALESCE(c <= full_date, false) AND NOT COALESCE(a <= full_date, false))
    AS awaiting_approval,
  count(p) FILTER (WHERE NOT COALESCE(c <= full_date, false) AND a <= full_date) AS awaiting_handover,
  count(p) FILTER (WHERE c <= full_date) AS in_transit, count(p) FILTER (WHERE e < full_date) AS overdue_orders
FROM dim_date LEFT JOIN o ON p <= full_date AND (d IS NULL OR d > full_date)
GROUP BY full_date"""

FIRST_TIMES_CTE = """first_times AS (
  SELECT * FROM parsed_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord) = 1)"""

PREVIOUS_SALE_PRICES = f"WITH {STAGED_CTES},{PARSED_CTES},{FIRST_TIMES_CTE},\n" + f"""line AS (
  SELECT i._ord, i.product_id, o.purchased_at AS sold_at, {_num('i.price')} AS price
  FROM stg_items i JOIN first_times o ON o.order_id = i.order_id
  WHERE i.product_id IS NOT NULL AND o.purchased_at IS NOT NULL),
sale AS (
  SELECT product_id, sold_at, arg_max(price, _ord) AS price FROM line WHERE price IS NOT NULL GROUP BY ALL)
SELECT l._ord, l.product_id, l.sold_at, l.price, s.price AS previous_price, s.sold_at AS previous_sold_at
FROM line l ASOF LEFT JOIN sale s ON s.product_id = l.product_id AND s.sold_at < l.sold_at"""

WAITING_PARCELS_CTES = f"""{STAGED_CTES},{PARSED_CTES},{FIRST_TIMES_CTE},
parcel AS (
  SELECT DISTINCT i.seller_id, i.order_id, o.approved_at AS a, o.carrier_at AS c
  FROM stg_items i JOIN first_times o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND o.approved_at < o.carrier_at),
moment AS (SELECT DISTINCT seller_id, a AS t FROM parcel UNION SELECT DISTINCT seller_id, c FROM parcel),
waiting AS (
  SELECT m.seller_id, m.t, count(p.order_id) AS n
  FROM moment m LEFT JOIN parcel p ON p.seller_id = m.seller_id AND p.a <= m.t AND p.c > m.t GROUP BY ALL),
peak AS (
  SELECT seller_id, max(n) AS n, arg_min(t, (-n, t)) AS peak_from FROM waiting GROUP BY seller_id),
period AS (
  SELECT p.seller_id, p.n, p.peak_from, min(w.t) AS peak_until
  FROM peak p JOIN waiting w ON w.seller_id = p.seller_id AND w.t > p.peak_from AND w.n < p.n GROUP BY ALL)"""

SELLER_HANDOVER_PEAKS = f"""WITH {WAITING_PARCELS_CTES}
SELECT seller_id, (SELECT count(*) FROM parcel c WHERE c.seller_id = p.seller_id) AS parcels, n AS peak_parcels,
  peak_from, peak_until FROM period p"""

SELLER_PEAK_PARCELS = f"""WITH {WAITING_PARCELS_CTES}
SELECT c.seller_id, c.order_id, c.a AS approved_at, c.c AS carrier_at
FROM parcel c JOIN period p ON p.seller_id = c.seller_id AND c.a < p.peak_until AND c.c > p.peak_from"""

PURCHASES_CTE = """purchase AS (
  SELECT o._ord, o.order_id, c.customer_unique_id AS person, o.purchased_at, o.delivered_at, o.estimated_at, r.total_price
  FROM parsed_orders o JOIN rollup r ON r.order_id = o.order_id JOIN dim_customer c ON c.customer_id = o.customer_id
  WHERE o.purchased_at IS NOT NULL AND c.customer_unique_id IS NOT NULL)"""

PURCHASE_SPREES = WAREHOUSE + f""", {PURCHASES_CTE}, marked AS (
  SELECT *, COALESCE(purchased_at - lag(purchased_at) OVER (PARTITION BY person ORDER BY purchased_at, _ord)
                     < INTERVAL 30 DAY, false) AS goes_on FROM purchase),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY person ORDER BY purchased_at, _ord) AS n FROM marked)
SELECT person AS customer_unique_id, CAST(n AS INTEGER) AS spree_number, min(purchased_at) AS first_purchase,
  max(purchased_at) AS last_purchase, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_spent
FROM numbered GROUP BY person, n"""

PURCHASES_AFTER_DELIVERY = WAREHOUSE + f""", {PURCHASES_CTE}, received AS (
  SELECT person, delivered_at, arg_max(order_id, _ord) AS order_id,
    arg_max(COALESCE(CAST(delivered_at AS DATE) > CAST(estimated_at AS DATE), false), _ord) AS late
  FROM purchase WHERE delivered_at IS NOT NULL GROUP BY ALL)
SELECT p._ord, p.order_id, p.person AS customer_unique_id, p.purchased_at, r.order_id AS received_order_id,
  r.delivered_at AS received_at, r.late AS received_late
FROM purchase p ASOF LEFT JOIN received r ON r.person = p.person AND r.delivered_at < p.purchased_at"""

SELLER_LATE_TREND = WAREHOUSE + """, delivery AS (
  SELECT f.seller_key, d.full_date, f.is_late_delivery_flag AS late
  FROM fact_order_delivery f JOIN dim_date d ON d.date_key = f.delivered_customer_date_key WHERE f.seller_key <> -1),
active AS (SELECT seller_key, min(full_date) AS a, max(full_date) AS b FROM delivery GROUP BY seller_key)
SELECT s.seller_id, d.full_date, count(x.late) AS deliveries_28d, count(*) FILTER (WHERE x.late) AS late_28d,
  CASE WHEN count(x.late) > 0 THEN count(*) FILTER (WHERE x.late) / count(x.late) END AS late_share_28d
FROM active v JOIN dim_date d ON d.full_date BETWEEN v.a AND v.b JOIN dim_seller s ON s.seller_key = v.seller_key
LEFT JOIN delivery x ON x.seller_key = v.seller_key AND x.full_date BETWEEN d.full_date - 27 AND d.full_date
GROUP BY s.seller_id, d.full_date"""

LINE_CATEGORY_CTE = f"""{PRODUCT_CTES}, line_category AS (
  SELECT i.order_id, i.product_id, {_num('i.price')} AS price,
         CASE WHEN COALESCE(p.name, '') = '' THEN 'unknown' ELSE COALESCE(e.english, p.name) END AS category
  FROM stg_items i LEFT JOIN product p ON p.product_id = i.product_id LEFT JOIN english e ON e.name = p.name)"""

DELIVERY_CUBE = WAREHOUSE + f""", {LINE_CATEGORY_CTE}, o AS (
  SELECT f.order_delivery_key AS k, c.customer_state, x.category, CAST(date_trunc('month', d.full_date) AS DATE) AS purchase_month,
         f.delivered_customer_date_key IS NOT NULL AS delivered, f.is_late_delivery_flag AS late
  FROM fact_order_delivery f LEFT JOIN dim_date d ON d.date_key = f.purchase_date_key
  LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
  JOIN (SELECT DISTINCT order_id, category FROM line_category) x ON x.order_id = f.order_id)
SELECT customer_state, category, purchase_month, grouping(customer_state) = 1 AS all_states,
  grouping(category) = 1 AS all_categories, grouping(purchase_month) = 1 AS all_months, count(DISTINCT k) AS orders,
  count(DISTINCT k) FILTER (WHERE delivered) AS delivered_orders, count(DISTINCT k) FILTER (WHERE late) AS late_orders,
  CASE WHEN count(DISTINCT k) FILTER (WHERE delivered) > 0
       THEN count(DISTINCT k) FILTER (WHERE late) / count(DISTINCT k) FILTER (WHERE delivered) END AS late_share
FROM o GROUP BY CUBE (customer_state, category, purchase_month)"""

CATEGORY_BESTSELLERS = WAREHOUSE + f""", {LINE_CATEGORY_CTE}, sold AS (
  SELECT category, product_id, count(*) AS lines, CAST(round(COALESCE(sum(price), 0), 2) AS DECIMAL(20,2)) AS revenue
  FROM line_category WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM stg_orders) GROUP BY ALL)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS sales_rank,
  product_id, lines, revenue, CASE WHEN sum(revenue) OVER c <> 0
    THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER c AS DOUBLE) END AS revenue_share
FROM sold WINDOW c AS (PARTITION BY category) QUALIFY sales_rank <= 10"""

REFRESH_WITH_QUARANTINE = WAREHOUSE + ", fault AS (\n" + "\n  UNION ALL ".join(
    f"SELECT order_id, '{c}' AS column_name FROM fact_order_delivery WHERE {c} IS NULL{more}"
    for c in required_columns("fact_order_delivery")
    for more in [" OR " + f"{c} = -1" if c in ("customer_key", "seller_key") else
                 f" OR length(rtrim({c}, ' ')) > {WAREHOUSE_TEXT_LIMITS['fact_order_delivery'][c]}"
                 if c in WAREHOUSE_TEXT_LIMITS["fact_order_delivery"] else ""]) + """)
SELECT DISTINCT f.order_id, f.column_name, CASE f.column_name
    WHEN 'purchase_date_key' THEN o.order_purchase_timestamp WHEN 'estimated_delivery_date_key' THEN o.order_estimated_delivery_date
    WHEN 'customer_key' THEN o.customer_id WHEN 'seller_key' THEN r.seller_id END AS source_value
FROM fault f LEFT JOIN (SELECT * FROM stg_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord) = 1) o
  ON o.order_id = f.order_id LEFT JOIN rollup r ON r.order_id = f.order_id"""


def _profile_sql() -> str:
    products = ["product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    tables = {f: list(STAGING_COLUMNS[t]) for f, t in FEEDS.items()} | {
        "raw_products": products, "raw_category_names": ["product_category_name", "product_category_name_english"]}
    parts = []
    for table, columns in tables.items():
        for c in columns:
            read = _ts("v") if c in TIMES else _num("v") if c in NUMBERS else None
            bad = f"count(*) FILTER (WHERE v IS NOT NULL AND ({read}) IS NULL)" if read else "CAST(NULL AS BIGINT)"
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
  count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value, CAST(max(length(v)) AS INTEGER) AS max_length,
  {bad} AS unreadable_count FROM (SELECT CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS v FROM {table})""")
    return "\nUNION ALL ".join(parts)


PROFILE_RAW_FEEDS = _profile_sql()

DELIVERY_BY_DISTANCE = WAREHOUSE + f""", first_point AS (
  SELECT geolocation_zip_code_prefix AS zip, {_num('geolocation_lat')} AS y, {_num('geolocation_lng')} AS x
  FROM stg_geo WHERE zip IS NOT NULL QUALIFY row_number() OVER (PARTITION BY zip ORDER BY _ord) = 1),
point AS (
  SELECT zip, radians(CAST(y AS DOUBLE)) AS lat, radians(CAST(x AS DOUBLE)) AS lng
  FROM first_point WHERE abs(y) <= 90 AND abs(x) <= 180),
apart AS (
  SELECT f.*, CASE WHEN a.lat = b.lat AND a.lng = b.lng THEN 0 WHEN a.lat + b.lat IS NOT NULL THEN 6371 * acos(least(1, greatest(-1,
    sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng)))) END AS km
  FROM fact_order_delivery f
  LEFT JOIN dim_customer c ON c.customer_key = f.customer_key LEFT JOIN point a ON a.zip = c.customer_zip_code_prefix
  LEFT JOIN dim_seller s ON s.seller_key = f.seller_key LEFT JOIN point b ON b.zip = s.seller_zip_code_prefix)
SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS band_km, count(*) AS orders,
  count(*) FILTER (WHERE is_late_delivery_flag) AS late_orders,
  count(*) FILTER (WHERE is_late_delivery_flag) / count(*) AS late_share,
  avg(delivery_time_days) AS avg_delivery_time_days, avg(CAST(total_freight_value AS DOUBLE)) AS avg_freight
FROM apart GROUP BY band_km"""

ORACLES: dict[str, str] = {
    "category_delivery_report": CATEGORY_DELIVERY_REPORT,
    "late_delivery_causes": LATE_DELIVERY_CAUSES,
    "daily_order_backlog": DAILY_ORDER_BACKLOG,
    "delivery_by_distance": DELIVERY_BY_DISTANCE,
    "parse_item_money": PARSE_ITEM_MONEY,
    "parse_order_timestamps": PARSE_ORDER_TIMESTAMPS,
    "normalize_geo_text": NORMALIZE_GEO_TEXT,
    "item_rollup": ITEM_ROLLUP,
    "delivery_measures": DELIVERY_MEASURES,
    "order_cost_and_lateness": ORDER_COST_AND_LATENESS,
    "build_dim_date": BUILD_DIM_DATE,
    "preview_rows": PREVIEW_ROWS,
    "build_geo_map": BUILD_GEO_MAP,
    "latest_customer_rows": LATEST_CUSTOMER_ROWS,
    "surrogate_keys": SURROGATE_KEYS,
    "build_dim_customer": BUILD_DIM_CUSTOMER,
    "build_dim_seller": BUILD_DIM_SELLER,
    "date_key_lookup": DATE_KEY_LOOKUP,
    "entity_key_lookup": ENTITY_KEY_LOOKUP,
    "build_fact_order_delivery": BUILD_FACT_ORDER_DELIVERY,
    "unmatched_orders_and_items": UNMATCHED_ORDERS_AND_ITEMS,
    "unknown_location_entities": UNKNOWN_LOCATION_ENTITIES,
    "constraint_range": CONSTRAINT_RANGE,
    "constraint_not_null": CONSTRAINT_NOT_NULL,
    "constraint_unique": CONSTRAINT_UNIQUE,
    "constraint_foreign_key": CONSTRAINT_FOREIGN_KEY,
    "constraint_fits": CONSTRAINT_FITS,
    "count_fact_vs_staging_orders": COUNT_FACT_VS_STAGING_ORDERS,
    "count_dim_customer_vs_staging": COUNT_DIM_CUSTOMER_VS_STAGING,
    "count_dim_seller_vs_staging": COUNT_DIM_SELLER_VS_STAGING,
    "agg_fact_vs_staging_items": AGG_FACT_VS_STAGING_ITEMS,
    "key_null_purchase_date": KEY_NULL_PURCHASE_DATE,
    "key_null_estimated_date": KEY_NULL_ESTIMATED_DATE,
    "key_null_customer": KEY_NULL_CUSTOMER,
    "key_unknown_customer": KEY_UNKNOWN_CUSTOMER,
    "key_null_seller": KEY_NULL_SELLER,
    "key_unknown_seller": KEY_UNKNOWN_SELLER,
    "key_orphan_customer": KEY_ORPHAN_CUSTOMER,
    "key_orphan_seller": KEY_ORPHAN_SELLER,
    "key_orphan_approved_date": KEY_ORPHAN_APPROVED_DATE,
    "duplicate_current_customers": DUPLICATE_CURRENT_CUSTOMERS,
    "duplicate_current_sellers": DUPLICATE_CURRENT_SELLERS,
    "duplicate_fact_orders": DUPLICATE_FACT_ORDERS,
    "rule_negative_delivery_time": RULE_NEGATIVE_DELIVERY_TIME,
    "rule_negative_processing_hours": RULE_NEGATIVE_PROCESSING_HOURS,
    "rule_negative_shipping_hours": RULE_NEGATIVE_SHIPPING_HOURS,
    "rule_negative_approve_hours": RULE_NEGATIVE_APPROVE_HOURS,
    "rule_approved_before_purchase": RULE_APPROVED_BEFORE_PURCHASE,
    "rule_carrier_before_approved": RULE_CARRIER_BEFORE_APPROVED,
    "rule_negative_total_price": RULE_NEGATIVE_TOTAL_PRICE,
    "rule_distinct_order_statuses": RULE_DISTINCT_ORDER_STATUSES,
    "null_order_status": NULL_ORDER_STATUS,
    "null_item_count": NULL_ITEM_COUNT,
    "null_total_price": NULL_TOTAL_PRICE,
    "null_total_freight": NULL_TOTAL_FREIGHT,
    "monthly_delivery_performance": MONTHLY_DELIVERY_PERFORMANCE,
    "late_rate_by_customer_state": LATE_RATE_BY_CUSTOMER_STATE,
    "seller_delivery_scorecard": SELLER_DELIVERY_SCORECARD,
    "top_late_sellers": TOP_LATE_SELLERS,
    "weekday_purchase_profile": WEEKDAY_PURCHASE_PROFILE,
    "repeat_buyers": REPEAT_BUYERS,
    "late_rate_by_route": LATE_RATE_BY_ROUTE,
    "delivery_estimate_accuracy": DELIVERY_ESTIMATE_ACCURACY,
    "freight_ratio_by_customer_state": FREIGHT_RATIO_BY_CUSTOMER_STATE,
    "order_status_by_month": ORDER_STATUS_BY_MONTH,
    "previous_sale_prices": PREVIOUS_SALE_PRICES,
    "seller_handover_peaks": SELLER_HANDOVER_PEAKS,
    "seller_peak_parcels": SELLER_PEAK_PARCELS,
    "purchase_sprees": PURCHASE_SPREES,
    "purchases_after_delivery": PURCHASES_AFTER_DELIVERY,
    "seller_late_trend": SELLER_LATE_TREND,
    "delivery_cube": DELIVERY_CUBE,
    "category_bestsellers": CATEGORY_BESTSELLERS,
    "refresh_with_quarantine": REFRESH_WITH_QUARANTINE,
    "profile_raw_feeds": PROFILE_RAW_FEEDS,
}
