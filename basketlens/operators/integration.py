"""Joins that integrate order lines, orders, products and the supplier catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import net_revenue
from basketlens.operators.cleaning import dedup_order_items, flag_price_outliers

CATALOG_RENAMES = {
    "item_name": "catalog_name",
    "dept": "catalog_category",
    "list_price_usd": "catalog_price",
    "supplier_cost": "catalog_cost",
    "in_stock_units": "stock_units",
}


def sales_fact(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicated lines joined to their order and product (inner on both), every status."""
    lines = dedup_order_items(order_items)
    orders = shop_orders.select("order_id", "customer_id", "order_date", "status")
    dims = products.select("product_id", "category", "cost")
    return (lines.join(orders, "order_id").join(dims, "product_id")
            .select("order_item_id", "order_id", "customer_id", "order_date", "status", "product_id",
                    "category", "quantity", "unit_price", "discount", "cost",
                    net_revenue().alias("net_revenue")))


def _merge(shop_side: DataFrame, catalog: DataFrame, catalog_columns: list[str]) -> DataFrame:
    catalog_side = catalog.select(
        F.col("SKU").alias("product_id"),
        *[F.col(src).alias(dst) for src, dst in CATALOG_RENAMES.items() if dst in catalog_columns],
        F.lit(True).alias("_in_catalog"),
    )
    merged = shop_side.withColumn("_in_shop", F.lit(True)).join(catalog_side, "product_id", "full")
    side = (F.when(F.col("_in_shop") & F.col("_in_catalog"), "both")
            .when(F.col("_in_shop"), "left_only").otherwise("right_only"))
    return merged.withColumn("merge_side", side).drop("_in_shop", "_in_catalog")


def merge_product_catalog(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full outer merge of products and catalog on product_id = SKU, with the side each id came from."""
    shop_side = products.select("product_id", "name", "category", "unit_price", "cost")
    cols = ["catalog_name", "catalog_category", "catalog_price", "stock_units"]
    return _merge(shop_side, catalog, cols).select(
        "product_id", "name", "category", "unit_price", "cost", *cols, "merge_side")


def clean_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products with price outlier flags, merged with the supplier catalog."""
    shop_side = flag_price_outliers(products)
    cols = ["catalog_name", "catalog_category", "catalog_price", "catalog_cost", "stock_units"]
    return _merge(shop_side, catalog, cols).select(
        "product_id", "name", "category", "subcategory", "unit_price", "cost", "price_outlier",
        *cols, "merge_side")


def catalog_mismatches(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products the supplier does not list (left_only) and SKUs the shop does not know (right_only)."""
    shop_ids = products.select("product_id")
    sku_ids = catalog.select(F.col("SKU").alias("product_id"))
    return (shop_ids.join(sku_ids, "product_id", "left_anti").withColumn("side", F.lit("left_only"))
            .unionByName(sku_ids.join(shop_ids, "product_id", "left_anti").withColumn("side", F.lit("right_only"))))


# Reference SQL (DuckDB dialect) for the tests.

SALES_FACT_SQL = """
WITH lines AS (
    SELECT MIN(order_item_id) AS order_item_id, order_id, product_id, quantity, unit_price, discount
    FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount
)
SELECT l.order_item_id, l.order_id, o.customer_id, o.order_date, o.status, l.product_id, p.category,
       l.quantity, l.unit_price, l.discount, p.cost,
       CAST(l.quantity * l.unit_price * (1 - l.discount) AS DECIMAL(38,4)) AS net_revenue
FROM lines l JOIN shop_orders o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
"""

MERGE_PRODUCT_CATALOG_SQL = """
SELECT COALESCE(p.product_id, c.SKU) AS product_id, p.name, p.category, p.unit_price, p.cost,
       c.item_name AS catalog_name, c.dept AS catalog_category, c.list_price_usd AS catalog_price,
       c.in_stock_units AS stock_units,
       CASE WHEN p.product_id IS NOT NULL AND c.SKU IS NOT NULL THEN 'both'
            WHEN p.product_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS merge_side
FROM products p FULL OUTER JOIN supplier_catalog c ON c.SKU = p.product_id
"""

CATALOG_MISMATCHES_SQL = """
SELECT product_id, 'left_only' AS side FROM products WHERE product_id NOT IN (SELECT SKU FROM supplier_catalog)
UNION ALL
SELECT SKU AS product_id, 'right_only' AS side FROM supplier_catalog WHERE SKU NOT IN (SELECT product_id FROM products)
"""
