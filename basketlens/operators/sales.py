"""The ten business queries over the raw shop tables.

Each function is the parameterised DataFrame form of one statement of the
SQL batch (the ``sql/*.sql`` files beside this module, in the same order as
``BUSINESS_QUERIES``). Lines are aggregated to the grain the next join needs
(per order, per product) before joining, so the big joins carry one row per
order or product instead of one per line.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import month_label
from basketlens.functions.money import EXACT, exact_mean, net_revenue, round_cents, round_ratio

SQL_DIR = Path(__file__).with_name("sql")

# The SQL batch, in its fixed order: result k is saved as query_0k.
BUSINESS_QUERIES = (
    "category_revenue",
    "top_customers",
    "mom_revenue",
    "return_rate",
    "quarterly_active_customers",
    "top_rated_products",
    "purchaser_device_engagement",
    "product_rank_in_category",
    "payment_mix",
    "country_category_margin",
)


def business_sql(name: str) -> str:
    """Text of one business statement (portable between Spark SQL and DuckDB)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _purchase_lines(order_items: DataFrame) -> DataFrame:
    return order_items.where(F.col("quantity") > 0)


def _revenue_per_order(order_items: DataFrame) -> DataFrame:
    return (_purchase_lines(order_items).groupBy("order_id")
            .agg(F.sum(net_revenue()).cast(EXACT).alias("revenue")))


def category_revenue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order value per category (returns left out)."""
    lines = _purchase_lines(order_items).select("order_id", "product_id", net_revenue().alias("rev"))
    joined = lines.join(products.select("product_id", "category"), "product_id")
    agg = joined.groupBy("category").agg(
        F.count_distinct("order_id").alias("num_orders"),
        F.sum("rev").cast(EXACT).alias("total"))
    return (agg.select("category", "num_orders", round_cents("total").alias("net_revenue"),
                       round_cents(exact_mean("total", "num_orders")).alias("aov"))
            .orderBy(F.desc("net_revenue")))


def top_customers(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                  n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest lifetime spend (ties to the smaller id)."""
    per_customer = (_revenue_per_order(order_items)
                    .join(shop_orders.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id").agg(F.sum("revenue").cast(EXACT).alias("spend")))
    return (per_customer.join(customers.select("customer_id", "name", "city", "signup_date"), "customer_id")
            .select("customer_id", "name", "city", "signup_date", round_cents("spend").alias("lifetime_spend"))
            .orderBy(F.desc("lifetime_spend"), "customer_id")
            .limit(n))


def mom_revenue(shop_orders: DataFrame, order_items: DataFrame, months: int = 24) -> DataFrame:
    """Revenue of the latest ``months`` months with sales, compared with the previous kept month.

    The limit is applied before the lag, so the earliest kept month has no
    previous value. The window runs over at most ``months`` rows.
    """
    monthly = (_revenue_per_order(order_items)
               .join(shop_orders.select("order_id", month_label("order_date").alias("ym")), "order_id")
               .groupBy("ym").agg(F.sum("revenue").cast(EXACT).alias("revenue")))
    latest = monthly.orderBy(F.desc("ym")).limit(months)
    prev = F.lag("revenue").over(Window.orderBy("ym"))
    return (latest.withColumn("prev", prev)
            .select("ym", round_cents("revenue").alias("revenue"),
                    round_cents("prev").alias("prev_month_revenue"),
                    round_cents(F.col("revenue") - F.col("prev")).alias("mom_change"))
            .orderBy("ym"))


def return_rate(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of lines (not units) with negative quantity, per category, 4 decimals."""
    per_product = order_items.groupBy("product_id").agg(
        F.count_if(F.col("quantity") < 0).alias("returns"), F.count(F.lit(1)).alias("lines"))
    per_category = (per_product.join(products.select("product_id", "category"), "product_id")
                    .groupBy("category").agg(F.sum("returns").alias("returns"), F.sum("lines").alias("lines")))
    return (per_category.select("category",
                                round_ratio(F.col("returns") / F.col("lines"), 4).alias("return_rate"))
            .orderBy(F.desc("return_rate")))


def quarterly_active_customers(shop_orders: DataFrame, since: str = "2024-04-01",
                               quarters: int = 3) -> DataFrame:
    """Customers whose orders since ``since`` fall in exactly ``quarters`` distinct calendar quarters."""
    return (shop_orders.where(F.col("order_date") >= F.to_date(F.lit(since)))
            .groupBy("customer_id")
            .agg(F.count_distinct(F.trunc("order_date", "quarter")).alias("active_quarters"))
            .where(F.col("active_quarters") == quarters))


def top_rated_products(reviews: DataFrame, products: DataFrame, min_reviews: int = 15,
                       n: int = 10) -> DataFrame:
    """The ``n`` products with the best rounded mean rating among those with ``min_reviews`` reviews."""
    per_product = reviews.groupBy("product_id").agg(
        F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("num_reviews"))
    return (per_product.where(F.col("num_reviews") >= min_reviews)
            .join(products.select("product_id", "name", "category"), "product_id")
            .select("product_id", "name", "category", round_ratio("mean", 2).alias("avg_rating"), "num_reviews")
            .orderBy(F.desc("avg_rating"), "product_id")
            .limit(n))


def purchaser_device_engagement(web_sessions: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Mean session length and pages per device, over visits of customers with any order."""
    buyers = shop_orders.select("customer_id").distinct()
    return (web_sessions.join(buyers, "customer_id", "left_semi")
            .groupBy("device")
            .agg(round_ratio(F.avg("duration_minutes"), 2).alias("avg_duration_minutes"),
                 round_ratio(F.avg("pages_viewed"), 2).alias("avg_pages_viewed")))


def product_rank_in_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product ranked within its category by unrounded revenue (ties share, gaps follow)."""
    per_product = (_purchase_lines(order_items).groupBy("product_id")
                   .agg(F.sum(net_revenue()).cast(EXACT).alias("revenue")))
    ranked = per_product.join(products.select("product_id", "name", "category"), "product_id")
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("revenue")))
    return ranked.select("category", "product_id", "name", round_cents("revenue").alias("revenue"),
                         rank.cast("int").alias("rank_in_category"))


def payment_mix(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per country and payment method, with the share within the country (3 decimals)."""
    per_customer = shop_orders.groupBy("customer_id", "payment_method").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_customer.join(customers.select("customer_id", "country"), "customer_id")
              .groupBy("country", "payment_method").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("country"))
    return counts.select("country", "payment_method", "n", round_ratio(F.col("n") / total, 3).alias("share"))


def country_category_margin(order_items: DataFrame, shop_orders: DataFrame, customers: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Gross margin per country and category: ``quantity * (price - cost) * (1 - discount)`` summed."""
    margin = (F.col("quantity") * (F.col("unit_price") - F.col("cost")) * (F.lit(1) - F.col("discount"))).cast(EXACT)
    per_order = (_purchase_lines(order_items)
                 .join(products.select("product_id", "category", "cost"), "product_id")
                 .groupBy("order_id", "category").agg(F.sum(margin).alias("margin")))
    per_customer = (per_order.join(shop_orders.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id", "category").agg(F.sum("margin").alias("margin")))
    return (per_customer.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country", "category").agg(F.sum("margin").cast(EXACT).alias("margin"))
            .select("country", "category", round_cents("margin").alias("gross_margin")))
