"""Explicit schemas of the landed feeds and of the warehouse tables."""

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_FEED = _schema(
    ("id", LongType()), ("title", StringType()), ("description", StringType()),
    ("category", StringType()), ("price", DoubleType()), ("rating", StringType()),
    ("brand", StringType()), ("stock", IntegerType()), ("tags", ArrayType(StringType())),
    ("fetched_at", TimestampType()))

CITY_GEO = _schema(("city", StringType()), ("state", StringType()),
                   ("zone", StringType()), ("tier", StringType()))

ORDER_FEED = _schema(
    ("order_id", StringType()), ("customer_id", LongType()), ("product_id", LongType()),
    ("order_date", DateType()), ("city", StringType()), ("quantity", IntegerType()),
    ("discount", DoubleType()), ("payment_method", StringType()), ("status", StringType()),
    ("age_group", StringType()), ("traffic_source", StringType()),
    ("delivery_days", IntegerType()), ("ab_group", StringType()),
    ("ingested_at", TimestampType()))

CART_ITEM = StructType([StructField("id", LongType()), StructField("productId", LongType()),
                        StructField("quantity", IntegerType())])

CART_FEED = _schema(("cart_id", LongType()), ("user_id", LongType()),
                    ("products", ArrayType(CART_ITEM)), ("fetched_at", TimestampType()))

SITE_EVENTS = _schema(
    ("event_id", LongType()), ("session_id", StringType()), ("customer_id", LongType()),
    ("event_type", StringType()), ("product_id", LongType()), ("event_ts", TimestampType()),
    ("received_at", TimestampType()), ("traffic_source", StringType()),
    ("device", StringType()), ("props", StringType()))

PAYMENT_FEED = _schema(
    ("payment_id", LongType()), ("order_id", StringType()), ("kind", StringType()),
    ("state", StringType()), ("amount", LongType()), ("paid_at", TimestampType()))

FEED_SCHEMAS = {
    "product_feed": PRODUCT_FEED,
    "city_geo": CITY_GEO,
    "order_feed": ORDER_FEED,
    "cart_feed": CART_FEED,
    "site_events": SITE_EVENTS,
    "payment_feed": PAYMENT_FEED,
}

FACT_ORDERS = _schema(
    ("order_id", StringType()), ("customer_id", LongType()), ("product_id", LongType()),
    ("product_name", StringType()), ("category", StringType()), ("date", DateType()),
    ("month", StringType()), ("month_name", StringType()), ("week", IntegerType()),
    ("year", IntegerType()), ("dow", StringType()), ("city", StringType()),
    ("state", StringType()), ("zone", StringType()), ("tier", StringType()),
    ("quantity", IntegerType()), ("unit_price", DoubleType()), ("discount_pct", DoubleType()),
    ("amount", LongType()), ("payment_method", StringType()), ("status", StringType()),
    ("age_group", StringType()), ("traffic_source", StringType()),
    ("delivery_days", IntegerType()), ("is_returned", IntegerType()),
    ("ab_group", StringType()), ("loaded_at", TimestampType()))

FACT_COLUMNS = [f.name for f in FACT_ORDERS.fields]

DIM_PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
    ("category_mapped", StringType()), ("price_usd", DoubleType()), ("price_inr", DoubleType()),
    ("rating_score", DoubleType()), ("rating_count", IntegerType()),
    ("description", StringType()), ("loaded_at", TimestampType()))

DIM_CUSTOMERS = _schema(
    ("customer_id", LongType()), ("age_group", StringType()), ("city", StringType()),
    ("state", StringType()), ("zone", StringType()), ("tier", StringType()),
    ("first_order_date", DateType()), ("last_order_date", DateType()),
    ("total_orders", LongType()), ("total_spend", DoubleType()),
    ("loaded_at", TimestampType()))

CART_LINES = _schema(
    ("cart_id", LongType()), ("fetched_at", TimestampType()), ("line_no", IntegerType()),
    ("user_id", LongType()), ("cart_date", DateType()), ("product_id", LongType()),
    ("quantity", IntegerType()))

QUARANTINED_ORDERS = _schema(
    ("order_id", StringType()), ("customer_id", LongType()), ("product_id", LongType()),
    ("order_date", DateType()), ("ingested_at", TimestampType()), ("reason", StringType()))

RUN_MANIFEST = _schema(
    ("last_run", TimestampType()), ("products", LongType()), ("orders", LongType()),
    ("total_revenue", LongType()), ("api_source", StringType()),
    ("db_loaded_at", TimestampType()), ("verification", MapType(StringType(), StringType())))
