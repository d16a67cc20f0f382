"""Declared schemas of the raw inputs. Types are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(4, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
    ("signup_date", T.DateType()), ("city", T.StringType()), ("country", T.StringType()),
    ("age", T.DoubleType()), ("gender", T.StringType()),
)
PRODUCTS = _struct(
    ("product_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
    ("subcategory", T.StringType()), ("unit_price", MONEY), ("cost", MONEY),
)
SHOP_ORDERS = _struct(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
    ("status", T.StringType()), ("payment_method", T.StringType()),
)
ORDER_ITEMS = _struct(
    ("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", MONEY), ("discount", FRACTION),
)
REVIEWS = _struct(
    ("review_id", T.LongType()), ("product_id", T.LongType()), ("customer_id", T.LongType()),
    ("rating", T.IntegerType()), ("review_date", T.DateType()), ("review_text", T.StringType()),
)
WEB_SESSIONS = _struct(
    ("session_id", T.LongType()), ("customer_id", T.LongType()),
    ("session_date", T.TimestampNTZType()), ("device", T.StringType()),
    ("duration_minutes", T.DoubleType()), ("pages_viewed", T.IntegerType()),
)
LEGACY_CUSTOMERS = _struct(
    ("customer_name", T.StringType()), ("email_addr", T.StringType()), ("signup_dt", T.StringType()),
    ("home_city", T.StringType()), ("marketing_segment", T.StringType()),
)
SUPPLIER_CATALOG = _struct(
    ("SKU", T.LongType()), ("item_name", T.StringType()), ("dept", T.StringType()),
    ("list_price_usd", T.DoubleType()), ("supplier_cost", T.DoubleType()),
    ("in_stock_units", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "reviews": REVIEWS,
    "web_sessions": WEB_SESSIONS,
    "legacy_customers": LEGACY_CUSTOMERS,
    "supplier_catalog": SUPPLIER_CATALOG,
}

CORE_TABLES = ("customers", "products", "shop_orders", "order_items", "reviews", "web_sessions")
