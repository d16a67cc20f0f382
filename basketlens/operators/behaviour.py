"""How customers behave: what they buy together, whether they return, how they arrive and what they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import month_start
from basketlens.functions.money import EXACT
from basketlens.operators.cleaning import clean_order_items, completed_orders
from basketlens.operators.recommend import product_pairs
from basketlens.sources.stages import cut_lineage


def basket_pairs(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Products bought in the same completed order, with support, lift and rank by frequency.

    A basket is the set of products an order bought; returns don't count.
    ``lift`` above 1 means together more often than by chance. Pairs of equal
    frequency share a rank. Ranks are worked out on one row per frequency, so
    the pairs are never sorted in a single task.
    """
    orders = completed_orders(shop_orders).select("order_id")
    baskets = cut_lineage(order_items.where(F.col("quantity") > 0).join(orders, "order_id")
                          .select("order_id", "product_id").distinct())
    pairs = cut_lineage(product_pairs(baskets, "order_id").groupBy("product_a", "product_b")
                        .agg(F.count(F.lit(1)).alias("orders_together")))
    more_frequent = F.sum("pairs").over(Window.orderBy(F.desc("orders_together"))
                                        .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (pairs.groupBy("orders_together").agg(F.count(F.lit(1)).alias("pairs"))
             .select("orders_together", (F.coalesce(more_frequent, F.lit(0)) + 1).alias("frequency_rank")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    return (pairs.join(ranks, "orders_together")
            .join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("_b")), "product_b")
            .withColumn("_total", total.cast("double"))
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") / F.col("_total")).alias("support"),
                    (F.col("orders_together") * F.col("_total") / (F.col("_a") * F.col("_b"))).alias("lift"),
                    "frequency_rank"))


def cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Share of each month's new buyers with a completed order in each later month, 0 where nobody returned.

    A customer is reduced to the set of months with orders, which the calendar
    bounds however often the customer buys.
    """
    months = completed_orders(shop_orders).groupBy("customer_id").agg(
        F.collect_set(month_start("order_date")).alias("months"))
    active = cut_lineage(months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
                         .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    latest = active.select(F.max("month")).scalar()
    grid = (active.where(F.col("cohort_month") == F.col("month"))
            .select("cohort_month", F.col("active").alias("cohort_customers"),
                    F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))).alias("month")))
    returned = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since"),
        "cohort_customers", returned.alias("active_customers"),
        (returned / F.col("cohort_customers")).alias("retention"))


def order_visit_attribution(shop_orders: DataFrame, order_items: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Each completed order with its net revenue and the customer's last web visit up to its day.

    Visits and orders are first reduced to one row per customer and day, so the
    window that carries the last visit forward sees at most one row per calendar
    day, even for an account with a large share of all visits.
    """
    orders = completed_orders(shop_orders).select("order_id", "customer_id", "order_date")
    visits = (web_sessions.where(F.col("customer_id").isNotNull())
              .select("customer_id", F.to_date("session_date").alias("order_date"),
                      F.struct("session_date", "session_id", "device").alias("visit")))
    days = (visits.unionByName(orders.select("customer_id", "order_date"), allowMissingColumns=True)
            .groupBy("customer_id", "order_date").agg(F.max("visit").alias("visit")))
    last_visit = F.last("visit", ignorenulls=True).over(Window.partitionBy("customer_id").orderBy("order_date"))
    revenue = clean_order_items(order_items).groupBy("order_id").agg(F.sum("net_revenue").alias("revenue"))
    return (orders.join(revenue, "order_id", "left")
            .join(days.select("customer_id", "order_date", last_visit.alias("visit")), ["customer_id", "order_date"], "left")
            .select("order_id", "customer_id", "order_date", "visit.session_id", "visit.session_date", "visit.device",
                    F.coalesce("revenue", F.lit(0)).cast(EXACT).alias("revenue")))


def review_words(reviews: DataFrame) -> DataFrame:
    """Every word of the reviews in lower case, with the number of reviews that use it and their mean rating.

    A word is a run of letters of any script with their combining marks.
    """
    runs = F.regexp_extract_all("review_text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    words = F.array_distinct(F.transform(runs, lambda run: F.lower(run)))
    return (reviews.select("rating", F.explode(words).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")))


# Reference SQL (DuckDB dialect) for the tests.

BASKET_PAIRS_SQL = """
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    WHERE i.quantity > 0 AND o.status = 'completed'
), sold AS (
    SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
), total AS (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS n FROM baskets)
SELECT p.product_a, p.product_b, p.orders_together, p.orders_together / t.n AS support,
       p.orders_together * t.n / (a.n * b.n) AS lift, RANK() OVER (ORDER BY p.orders_together DESC) AS frequency_rank
FROM pairs p JOIN sold a ON a.product_id = p.product_a JOIN sold b ON b.product_id = p.product_b, total t
"""

COHORT_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM shop_orders WHERE status = 'completed'
), firsts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id
), active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, COUNT(*) AS n
    FROM months JOIN firsts USING (customer_id) GROUP BY 1, 2
), grid AS (
    SELECT cohort_month, n, unnest(range(0, date_diff('month', cohort_month, (SELECT MAX(month) FROM months)) + 1))
           AS months_since
    FROM active WHERE months_since = 0
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.n AS cohort_customers,
       COALESCE(a.n, 0) AS active_customers, COALESCE(a.n, 0) / g.n AS retention
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since
"""

ORDER_VISIT_ATTRIBUTION_SQL = """
WITH lines AS (
    SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items
), revenue AS (
    SELECT order_id, SUM(CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,4))) AS revenue
    FROM lines GROUP BY order_id
), matched AS (
    SELECT o.order_id, o.customer_id, o.order_date, v.session_id, v.session_date, v.device,
           ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY v.session_date DESC NULLS LAST, v.session_id DESC) AS k
    FROM shop_orders o LEFT JOIN web_sessions v
      ON v.customer_id = o.customer_id AND CAST(v.session_date AS DATE) <= o.order_date
    WHERE o.status = 'completed'
)
SELECT m.order_id, m.customer_id, m.order_date, m.session_id, m.session_date, m.device,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM matched m LEFT JOIN revenue r ON r.order_id = m.order_id WHERE m.k = 1
"""

REVIEW_WORDS_SQL = r"""
WITH words AS (
    SELECT rating, unnest(list_distinct(list_transform(regexp_extract_all(review_text, '\p{L}[\p{L}\p{M}]*'),
                                                       lambda w: lower(w)))) AS word
    FROM reviews
)
SELECT word, COUNT(*) AS reviews, AVG(rating) AS avg_rating FROM words GROUP BY word
"""
