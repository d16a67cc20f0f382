"""Data-quality audit of the raw inputs as (metric, value) rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import LINE_CONTENT, flag_price_outliers
from basketlens.operators.legacy import is_test_account, normalize_headers, normalize_identity


def _metrics(df: DataFrame, **values: Column) -> DataFrame:
    """One row per named aggregate of a table, all from a single pass over it."""
    counted = df.agg(*[F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in values.items()])
    return counted.unpivot([], list(values), "metric", "value")


def legacy_metrics(legacy: DataFrame) -> DataFrame:
    """Size, junk rows, repeated emails and names shared without an email, of rows counted per person first."""
    named = normalize_headers(legacy)
    blank = F.forall(F.array(*[F.col(f"`{c}`").cast("string") for c in named.columns]), lambda value: value.isNull())
    people = (normalize_identity(named.withColumn("kept", ~blank & ~is_test_account("name", "email")))
              .groupBy("kept", "email_clean", F.when(F.col("email_clean").isNull(), F.col("name_clean")).alias("name"))
              .agg(F.count(F.lit(1)).alias("n")))
    rows, known = F.col("n"), F.col("email_clean").isNotNull()
    return _metrics(people, legacy_rows=F.sum(rows), legacy_junk_dropped=F.sum(F.when(~F.col("kept"), rows)),
                    legacy_repeated_emails=F.sum(F.when(F.col("kept") & known, rows - 1)),
                    legacy_name_duplicates=F.sum(F.when(F.col("kept") & ~known & (rows >= 2), rows)))


def catalog_metrics(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sizes of both product lists, price outliers, and ids that only one side has."""
    shop = flag_price_outliers(products).select("product_id", F.lit(1).alias("shop"), F.lit(0).alias("supplier"),
                                                F.col("price_outlier").cast("int").alias("outlier"))
    supplier = catalog.select(F.col("SKU").alias("product_id"), F.lit(0).alias("shop"), F.lit(1).alias("supplier"),
                              F.lit(0).alias("outlier"))
    ids = shop.unionByName(supplier).groupBy("product_id").agg(*[F.sum(c).alias(c) for c in ("shop", "supplier", "outlier")])
    unknown = F.col("product_id").isNull()  # a missing id matches nothing
    return _metrics(ids, products_rows=F.sum("shop"), catalog_rows=F.sum("supplier"), price_outliers=F.sum("outlier"),
                    products_only_in_shop=F.sum(F.when(unknown | (F.col("supplier") == 0), F.col("shop"))),
                    skus_only_in_catalog=F.sum(F.when(unknown | (F.col("shop") == 0), F.col("supplier"))))


def cleaning_audit(customers: DataFrame, products: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                   reviews: DataFrame, legacy: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sizes, junk rows, duplicates, outliers and catalog mismatches, one row per metric.

    Every table gives all its metrics in one pass; only the products are read
    once more before, for the quartiles of their prices.
    """
    every = F.count(F.lit(1))
    contents = order_items.groupBy(*LINE_CONTENT).agg(every.alias("n"))
    return reduce(DataFrame.unionByName, [
        _metrics(customers, customers_rows=every),
        _metrics(shop_orders, shop_orders_rows=every),
        _metrics(reviews, reviews_rows=every, reviews_with_text=F.count("review_text")),
        _metrics(contents, order_items_rows=F.sum("n"), duplicate_order_lines=F.sum(F.col("n") - 1)),
        legacy_metrics(legacy),
        catalog_metrics(products, catalog),
    ])


# Reference SQL (DuckDB dialect) for the tests. Name duplicates group by the stripped lower-case
# name, which groups exactly as the capitalised form does.

_STRIP = r"regexp_replace({c}, '^[\s\x0b\x1c-\x1f\x85\p{{Z}}]+|[\s\x0b\x1c-\x1f\x85\p{{Z}}]+$', '', 'g')"

CLEANING_AUDIT_SQL = """
WITH kept AS (
    SELECT lower(""" + _STRIP.format(c="customer_name") + """) AS name_key,
           lower(""" + _STRIP.format(c="email_addr") + """) AS email_clean
    FROM legacy_customers
    WHERE NOT (customer_name IS NULL AND email_addr IS NULL AND signup_dt IS NULL AND home_city IS NULL
               AND marketing_segment IS NULL)
      AND NOT (COALESCE(contains(lower(customer_name), 'test'), FALSE)
               OR COALESCE(contains(lower(email_addr), 'test'), FALSE))
), quartiles AS (
    SELECT CAST(ROUND(quantile_cont(CAST(unit_price AS DOUBLE), 0.25), 4) AS DECIMAL(28,4)) AS q1,
           CAST(ROUND(quantile_cont(CAST(unit_price AS DOUBLE), 0.75), 4) AS DECIMAL(28,4)) AS q3
    FROM products
)
SELECT 'customers_rows' AS metric, COUNT(*) AS value FROM customers
UNION ALL SELECT 'products_rows', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders_rows', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items_rows', COUNT(*) FROM order_items
UNION ALL SELECT 'reviews_rows', COUNT(*) FROM reviews
UNION ALL SELECT 'legacy_rows', COUNT(*) FROM legacy_customers
UNION ALL SELECT 'catalog_rows', COUNT(*) FROM supplier_catalog
UNION ALL SELECT 'legacy_junk_dropped', (SELECT COUNT(*) FROM legacy_customers) - (SELECT COUNT(*) FROM kept)
UNION ALL SELECT 'legacy_repeated_emails', COUNT(email_clean) - COUNT(DISTINCT email_clean) FROM kept
UNION ALL SELECT 'legacy_name_duplicates', COALESCE(SUM(n), 0) FROM (
    SELECT COUNT(*) AS n FROM kept WHERE email_clean IS NULL GROUP BY name_key HAVING COUNT(*) >= 2)
UNION ALL SELECT 'reviews_with_text', COUNT(review_text) FROM reviews
UNION ALL SELECT 'price_outliers', COUNT(*) FROM products p, quartiles q
    WHERE p.unit_price < q.q1 - 1.5 * (q.q3 - q.q1) OR p.unit_price > q.q3 + 1.5 * (q.q3 - q.q1)
UNION ALL SELECT 'products_only_in_shop', COUNT(*) FROM products
    WHERE product_id NOT IN (SELECT SKU FROM supplier_catalog)
UNION ALL SELECT 'skus_only_in_catalog', COUNT(*) FROM supplier_catalog
    WHERE SKU NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'duplicate_order_lines', (SELECT COUNT(*) FROM order_items) - (
    SELECT COUNT(*) FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items))
"""
