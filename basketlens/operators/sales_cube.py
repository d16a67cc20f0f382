"""Sales by country, category and month with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import month_start
from basketlens.functions.money import exact_sum


def _with_total(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Each row twice: as it is, and with ``column`` NULL and ``flag`` true, to be summed over."""
    return (df.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn(column, F.when(~F.col(flag), F.col(column))))


def sales_cube(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue of every country, category and month, and of all their totals.

    ``lines`` are cleaned lines of completed orders. Unknown customers and
    products count under a NULL country or category. Distinct counts don't add
    up, so rows are reduced in three steps: to one per order, where
    categories are totalled; to one per customer, where months are; and then
    countries. Each distinct count is a plain count of the step before,
    and no step shuffles more than twice the rows of the last.
    """
    sums = F.sum("units").alias("units"), F.sum("net_revenue").alias("net_revenue")
    categories = ["category", "all_categories"]
    months = ["month", "all_months"]
    sold = (lines.select("order_id", "customer_id", "product_id", month_start("order_date").alias("month"),
                         F.col("quantity").cast("bigint").alias("units"), "net_revenue")
            .join(products.select("product_id", "category"), "product_id", "left"))
    per_order = (_with_total(sold, "category", "all_categories")
                 .groupBy("order_id", "customer_id", "month", *categories).agg(*sums))
    per_customer = (_with_total(per_order, "month", "all_months").groupBy("customer_id", *categories, *months)
                    .agg(F.count(F.lit(1)).alias("orders"), *sums)
                    .join(customers.select("customer_id", "country"), "customer_id", "left"))
    return (_with_total(per_customer, "country", "all_countries").groupBy("country", "all_countries", *categories, *months)
            .agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("units").alias("units"),
                 exact_sum("net_revenue").alias("net_revenue"))
            .select("country", "category", "month", "all_countries", "all_categories", "all_months", "orders", "customers",
                    "units", "net_revenue"))


# Reference SQL (DuckDB dialect) for the tests.

SALES_CUBE_SQL = """
SELECT c.country, p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       GROUPING(c.country) = 1 AS all_countries, GROUPING(p.category) = 1 AS all_categories,
       GROUPING(CAST(date_trunc('month', o.order_date) AS DATE)) = 1 AS all_months,
       COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.customer_id) AS customers,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue
FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items) l
JOIN shop_orders o USING (order_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
WHERE o.status = 'completed'
GROUP BY CUBE (c.country, p.category, CAST(date_trunc('month', o.order_date) AS DATE))
"""
