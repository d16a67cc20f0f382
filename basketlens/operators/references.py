"""Rows that name a customer, product or order that the shop doesn't have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Table, its key, the column that refers elsewhere, and where to; the column has the same name there.
REFERENCES = (
    ("shop_orders", "order_id", "customer_id", "customers"),
    ("reviews", "review_id", "customer_id", "customers"),
    ("web_sessions", "session_id", "customer_id", "customers"),
    ("order_items", "order_item_id", "product_id", "products"),
    ("reviews", "review_id", "product_id", "products"),
    ("order_items", "order_item_id", "order_id", "shop_orders"),
)


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per row and column of ``tables`` whose value is missing in the table it refers to; NULL refers to nothing.

    Rows loaded twice count once.
    """
    broken = []
    for name, key, column, target in REFERENCES:
        rows = tables[name].select(key, column).where(F.col(column).isNotNull())
        broken.append(rows.join(tables[target].select(column), column, "left_anti").distinct().select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).alias("row_id"),
            F.col(column).alias("missing_id")))
    return reduce(DataFrame.unionByName, broken)


# Reference SQL (DuckDB dialect) for the tests.

BROKEN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{name}' AS table_name, '{column}' AS column_name, {key} AS row_id, {column} AS missing_id
FROM {name} WHERE {column} NOT IN (SELECT {column} FROM {target} WHERE {column} IS NOT NULL)
""" for name, key, column, target in REFERENCES)
