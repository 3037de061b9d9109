"""Table layouts of the staging and warehouse layers, and their load-time rules.

Every staging column is nullable text with a length limit; warehouse tables are
typed.  The rule lists here drive the constraint operators and the table
creation job, so each rule is stated once.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAGING = "staging"
WAREHOUSE = "dwh"

# Raw feed -> staging table, in load order.
FEEDS: dict[str, str] = {
    "raw_orders": "stg_orders",
    "raw_order_items": "stg_order_items",
    "raw_customers": "stg_customers",
    "raw_sellers": "stg_sellers",
    "raw_geolocation": "stg_geolocation",
}

# Staging columns with their maximum length in characters, in feed order.
STAGING_COLUMNS: dict[str, dict[str, int]] = {
    "stg_orders": {
        "order_id": 32,
        "customer_id": 32,
        "order_status": 20,
        "order_purchase_timestamp": 30,
        "order_approved_at": 30,
        "order_delivered_carrier_date": 30,
        "order_delivered_customer_date": 30,
        "order_estimated_delivery_date": 30,
    },
    "stg_order_items": {
        "order_id": 32,
        "order_item_id": 5,
        "product_id": 32,
        "seller_id": 32,
        "shipping_limit_date": 30,
        "price": 20,
        "freight_value": 20,
    },
    "stg_customers": {
        "customer_id": 32,
        "customer_unique_id": 32,
        "customer_zip_code_prefix": 5,
        "customer_city": 100,
        "customer_state": 2,
    },
    "stg_sellers": {
        "seller_id": 32,
        "seller_zip_code_prefix": 5,
        "seller_city": 100,
        "seller_state": 2,
    },
    "stg_geolocation": {
        "geolocation_zip_code_prefix": 5,
        "geolocation_lat": 30,
        "geolocation_lng": 30,
        "geolocation_city": 100,
        "geolocation_state": 2,
    },
}

ORD = "_ord"
LOAD_TS = "_load_timestamp"


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


MONEY = T.DecimalType(10, 2)

DIM_DATE = _schema([
    ("date_key", T.IntegerType()),
    ("full_date", T.DateType()),
    ("day_of_week", T.ShortType()),
    ("day_name", T.StringType()),
    ("day_of_month", T.ShortType()),
    ("day_of_year", T.ShortType()),
    ("week_of_year", T.ShortType()),
    ("month_name", T.StringType()),
    ("month_number", T.ShortType()),
    ("quarter", T.ShortType()),
    ("year", T.IntegerType()),
    ("is_weekend", T.BooleanType()),
    ("is_weekday", T.BooleanType()),
])


def _entity_schema(entity: str, with_unique_id: bool) -> T.StructType:
    spec: list[tuple[str, T.DataType]] = [
        (f"{entity}_key", T.IntegerType()),
        (f"{entity}_id", T.StringType()),
    ]
    if with_unique_id:
        spec.append((f"{entity}_unique_id", T.StringType()))
    spec += [
        (f"{entity}_zip_code_prefix", T.StringType()),
        (f"{entity}_city", T.StringType()),
        (f"{entity}_state", T.StringType()),
        (f"{entity}_state_name", T.StringType()),
        (f"{entity}_region", T.StringType()),
        ("effective_start_date", T.TimestampNTZType()),
        ("effective_end_date", T.TimestampNTZType()),
        ("is_current", T.BooleanType()),
    ]
    return _schema(spec)


DIM_CUSTOMER = _entity_schema("customer", True)
DIM_SELLER = _entity_schema("seller", False)

FACT = _schema([
    ("order_delivery_key", T.LongType()),
    ("order_id", T.StringType()),
    ("purchase_date_key", T.IntegerType()),
    ("approved_date_key", T.IntegerType()),
    ("delivered_carrier_date_key", T.IntegerType()),
    ("delivered_customer_date_key", T.IntegerType()),
    ("estimated_delivery_date_key", T.IntegerType()),
    ("customer_key", T.IntegerType()),
    ("seller_key", T.IntegerType()),
    ("order_status", T.StringType()),
    ("delivery_time_days", T.IntegerType()),
    ("estimated_delivery_time_days", T.IntegerType()),
    ("delivery_time_difference_days", T.IntegerType()),
    ("is_late_delivery_flag", T.BooleanType()),
    ("time_to_approve_hours", MONEY),
    ("seller_processing_hours", MONEY),
    ("carrier_shipping_hours", MONEY),
    ("item_count", T.IntegerType()),
    ("total_freight_value", MONEY),
    ("total_price", MONEY),
    ("order_count", T.ShortType()),
    ("dw_load_timestamp", T.TimestampNTZType()),
])

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "fact_order_delivery": FACT,
}

# Columns that may hold NULL; every other warehouse column is required.
NULLABLE: dict[str, set[str]] = {
    "dim_date": set(),
    "dim_customer": {"customer_state_name", "customer_region", "effective_end_date"},
    "dim_seller": {"seller_state_name", "seller_region", "effective_end_date"},
    "fact_order_delivery": {
        "approved_date_key",
        "delivered_carrier_date_key",
        "delivered_customer_date_key",
        "delivery_time_days",
        "estimated_delivery_time_days",
        "delivery_time_difference_days",
        "is_late_delivery_flag",
        "time_to_approve_hours",
        "seller_processing_hours",
        "carrier_shipping_hours",
    },
}


def required_columns(table: str) -> list[str]:
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if f.name not in NULLABLE[table]]


# Primary and unique keys, in the order they are checked.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("dim_date", ("date_key",)),
    ("dim_date", ("full_date",)),
    ("dim_customer", ("customer_key",)),
    ("dim_customer", ("customer_id", "effective_end_date")),
    ("dim_seller", ("seller_key",)),
    ("dim_seller", ("seller_id", "effective_end_date")),
    ("fact_order_delivery", ("order_delivery_key",)),
    ("fact_order_delivery", ("order_id",)),
]

# Fact column -> (referenced table, referenced key).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("purchase_date_key", "dim_date", "date_key"),
    ("approved_date_key", "dim_date", "date_key"),
    ("delivered_carrier_date_key", "dim_date", "date_key"),
    ("delivered_customer_date_key", "dim_date", "date_key"),
    ("estimated_delivery_date_key", "dim_date", "date_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("seller_key", "dim_seller", "seller_key"),
]

# Calendar part -> inclusive bounds.
CALENDAR_RANGES: list[tuple[str, int, int]] = [
    ("day_of_week", 1, 7),
    ("day_of_month", 1, 31),
    ("day_of_year", 1, 366),
    ("week_of_year", 1, 53),
    ("month_number", 1, 12),
    ("quarter", 1, 4),
]

# Text length limits of the warehouse tables.
WAREHOUSE_TEXT_LIMITS: dict[str, dict[str, int]] = {
    "dim_date": {"day_name": 10, "month_name": 10},
    "dim_customer": {
        "customer_id": 32,
        "customer_unique_id": 32,
        "customer_zip_code_prefix": 5,
        "customer_city": 100,
        "customer_state": 2,
        "customer_state_name": 50,
        "customer_region": 50,
    },
    "dim_seller": {
        "seller_id": 32,
        "seller_zip_code_prefix": 5,
        "seller_city": 100,
        "seller_state": 2,
        "seller_state_name": 50,
        "seller_region": 50,
    },
    "fact_order_delivery": {"order_id": 32, "order_status": 20},
}

# Fact columns stored as decimal(10,2).
FACT_DECIMALS = [
    "time_to_approve_hours",
    "seller_processing_hours",
    "carrier_shipping_hours",
    "total_price",
    "total_freight_value",
]
