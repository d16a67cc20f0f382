"""Cleaning of customers, reviews, products and order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import net_revenue
from basketlens.functions.stats import exact_quantiles

LINE_CONTENT = ("order_id", "product_id", "quantity", "unit_price", "discount")
LINE_COLUMNS = ("order_item_id",) + LINE_CONTENT
# Lines that one task groups and joins, on average: they take about 1 KB each in its memory, and far less in a shuffle.
LINES_PER_TASK = 300_000
CUSTOMER_COLUMNS = ("customer_id", "name", "email", "signup_date", "city", "country", "age", "gender")


def impute_median(customers: DataFrame, column: str = "age") -> DataFrame:
    """Fill NULL ``column`` with the exact median of the present values and flag the filled rows.

    The median (mean of the two middle values for an even count) is one
    scalar subquery, computed once and shipped to every task; no join.
    """
    median = customers.select(F.percentile(F.col(column).cast("double"), 0.5)).scalar()
    return customers.withColumns({
        f"{column}_was_missing": F.col(column).isNull(),
        column: F.coalesce(F.col(column).cast("double"), median),
    })


def approx_median_impute(customers: DataFrame, column: str = "age", accuracy: int = 10000) -> DataFrame:
    """Like :func:`impute_median`, with a sketch median whose rank error is at most n / accuracy.

    For tables whose distinct values are too many for an exact median.
    """
    median = customers.select(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy)).scalar()
    return customers.withColumns({
        f"{column}_was_missing": F.col(column).isNull(),
        column: F.coalesce(F.col(column).cast("double"), median),
    })


def fill_unknown(df: DataFrame, columns: tuple[str, ...] = ("city", "gender"), label: str = "Unknown") -> DataFrame:
    """NULL values of ``columns`` become ``label``; every other value is kept as given."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in columns})


def clean_customers(customers: DataFrame) -> DataFrame:
    """Missing-value policy for customers: median age with a flag, Unknown city and gender."""
    return fill_unknown(impute_median(customers)).select(*CUSTOMER_COLUMNS, "age_was_missing")


def reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Reviews that carry text (empty text counts as text)."""
    return reviews.where(F.col("review_text").isNotNull())


def _fences(q1, q3):
    iqr = q3 - q1
    return q1 - F.lit(Decimal("1.5")) * iqr, q3 + F.lit(Decimal("1.5")) * iqr


def flag_price_outliers(products: DataFrame, price: str = "unit_price") -> DataFrame:
    """Add ``price_outlier``: price strictly outside the 1.5 IQR fences of all prices.

    Quartiles are the exact interpolated ones; prices have two decimals, so a
    quartile has at most four and is recovered exactly. NULL price is false.
    """
    quartiles = products.select(exact_quantiles(price, [0.25, 0.75], 4)).scalar()
    # Projected once, so the quartiles are one subquery however often the fences use them.
    low, high = _fences(F.col("_q")[0], F.col("_q")[1])
    value = F.col(price)
    return (products.withColumn("_q", quartiles)
            .withColumn("price_outlier", F.coalesce((value < low) | (value > high), F.lit(False)))
            .drop("_q"))


def approx_price_outliers(products: DataFrame, price: str = "unit_price", accuracy: int = 10000) -> DataFrame:
    """Outlier flags from sketch quartiles (rank error at most n / accuracy), returned as q1 and q3.

    The quartiles are actual prices, so the flags are exactly consistent with them.
    """
    quartiles = products.select(
        F.percentile_approx(F.col(price), F.array(F.lit(0.25), F.lit(0.75)), accuracy)).scalar()
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    low, high = _fences(q1, q3)
    value = F.col(price)
    return products.withColumn("_q", quartiles).select(
        "product_id", price, q1.alias("q1"), q3.alias("q3"),
        F.coalesce((value < low) | (value > high), F.lit(False)).alias("price_outlier"),
    )


def by_order(order_items: DataFrame) -> DataFrame:
    """Lines partitioned by ``order_id``, in as many partitions as their number asks for.

    Spark merges partitions by their compressed size, which says little about
    the memory that lines take, so it only chooses for tables that are small for
    the cluster. Counting the lines of a Parquet table reads no columns.
    """
    partitions = -(-order_items.count() // LINES_PER_TASK)
    few = partitions <= order_items.sparkSession.sparkContext.defaultParallelism
    return order_items.repartition("order_id") if few else order_items.repartition(partitions, "order_id")


def dedup_order_items(order_items: DataFrame) -> DataFrame:
    """Drop re-sent lines: of lines equal in order, product, quantity, price and discount keep the smallest id.

    The lines are hash-partitioned by ``order_id`` first. That one shuffle
    serves the deduplication (all copies of a line share an order) and every
    later join to ``shop_orders`` on ``order_id``, which then needs no second
    shuffle of the largest table. Large tables get one partition for every
    ``LINES_PER_TASK`` lines, so the memory of a task doesn't grow with them.
    """
    return (by_order(order_items)
            .groupBy(*LINE_CONTENT)
            .agg(F.min("order_item_id").alias("order_item_id"))
            .select(*LINE_COLUMNS))


def line_measures(order_items: DataFrame) -> DataFrame:
    """Add ``is_return`` (negative quantity) and exact signed ``net_revenue``."""
    return order_items.withColumns({
        "is_return": F.col("quantity") < 0,
        "net_revenue": net_revenue(),
    })


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """Deduplicated lines with return flag and net revenue: the line table revenue analysis uses."""
    return line_measures(dedup_order_items(order_items))


def completed_orders(shop_orders: DataFrame, status: str = "completed") -> DataFrame:
    """Orders whose status is exactly ``status`` (case and spaces count)."""
    return shop_orders.where(F.col("status") == F.lit(status))


# Reference SQL (DuckDB dialect, raw tables as views under their own names), used by the tests
# to cross-check the DataFrame operators.

DEDUP_ORDER_ITEMS_SQL = """
SELECT MIN(order_item_id) AS order_item_id, order_id, product_id, quantity, unit_price, discount
FROM order_items
GROUP BY order_id, product_id, quantity, unit_price, discount
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount,
       quantity < 0 AS is_return,
       CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,4)) AS net_revenue
FROM ({DEDUP_ORDER_ITEMS_SQL}) d
"""

LINE_MEASURES_SQL = """
SELECT order_item_id, quantity, quantity < 0 AS is_return,
       CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,4)) AS net_revenue
FROM order_items
"""

COMPLETED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'completed'"

IMPUTE_MEDIAN_SQL = """
SELECT customer_id, COALESCE(age, (SELECT median(age) FROM customers)) AS age, age IS NULL AS age_was_missing
FROM customers
"""

FILL_UNKNOWN_SQL = """
SELECT customer_id, COALESCE(city, 'Unknown') AS city, COALESCE(gender, 'Unknown') AS gender FROM customers
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, name, email, signup_date, COALESCE(city, 'Unknown') AS city, country,
       COALESCE(age, (SELECT median(age) FROM customers)) AS age, COALESCE(gender, 'Unknown') AS gender,
       age IS NULL AS age_was_missing
FROM customers
"""

REVIEWS_WITH_TEXT_SQL = "SELECT * FROM reviews WHERE review_text IS NOT NULL"

PRICE_QUARTILES_SQL = """
SELECT CAST(ROUND(quantile_cont(CAST(unit_price AS DOUBLE), 0.25), 4) AS DECIMAL(28,4)) AS q1,
       CAST(ROUND(quantile_cont(CAST(unit_price AS DOUBLE), 0.75), 4) AS DECIMAL(28,4)) AS q3
FROM products
"""

FLAG_PRICE_OUTLIERS_SQL = f"""
SELECT p.product_id, p.unit_price,
       COALESCE(p.unit_price < q.q1 - 1.5 * (q.q3 - q.q1) OR p.unit_price > q.q3 + 1.5 * (q.q3 - q.q1), FALSE)
           AS price_outlier
FROM products p, ({PRICE_QUARTILES_SQL}) q
"""
