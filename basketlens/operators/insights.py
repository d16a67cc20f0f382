"""The tables behind the business answers: segments, margin, ratings, conversion and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import EXACT, net_revenue, round_half_up
from basketlens.operators.cleaning import completed_orders, dedup_order_items
from basketlens.operators.rfm import RFM_METRICS_CTE


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Net revenue per RFM segment, largest first (the first row is the top segment)."""
    return (segments.groupBy("segment").agg(F.sum("monetary").cast(EXACT).alias("revenue"))
            .orderBy(F.desc("revenue")))


def segment_demographics(segments: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Mean imputed age, most common country (alphabetical on ties) and share of women per segment."""
    joined = segments.select("customer_id", "segment").join(
        clean_customers.select("customer_id", "age", "country", "gender"), "customer_id")
    female = F.coalesce((F.col("gender") == "F").cast("double"), F.lit(0.0))
    return joined.groupBy("segment").agg(
        round_half_up(F.avg("age"), 2).alias("avg_age"),
        F.mode("country", True).alias("top_country"),
        round_half_up(F.avg(female), 2).alias("pct_female"))


def effective_margin(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """``100 * (revenue - cost of units) / revenue`` per category, returns reducing both.

    Lines are reduced per product first (revenue and units), so the join to
    products carries one row per product; the cost of units is then exactly
    ``cost * units``.
    """
    return margin_of_lines(dedup_order_items(order_items), products)


def margin_of_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``effective_margin`` of lines without repeats."""
    per_product = lines.groupBy("product_id").agg(
        F.sum(net_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    joined = per_product.join(
        products.select("product_id", "category", "cost").where(F.col("category").isNotNull()), "product_id")
    per_category = joined.groupBy("category").agg(
        F.sum("revenue").cast(EXACT).alias("net_revenue"),
        F.sum(F.coalesce(F.col("units") * F.col("cost"), F.lit(0))).cast("decimal(38,2)").alias("net_cost"))
    pct = F.when(F.col("net_revenue") != 0,
                 F.lit(100.0) * (F.col("net_revenue") - F.col("net_cost")).cast("double")
                 / F.col("net_revenue").cast("double"))
    return per_category.withColumn("effective_margin_pct", pct).orderBy(F.desc("effective_margin_pct"))


def customer_ratings(reviews: DataFrame, metrics: DataFrame) -> DataFrame:
    """Mean rating per reviewing customer, with the ``frequency`` of ``metrics`` (customers in both only)."""
    per_customer = reviews.groupBy("customer_id").agg(F.avg("rating").alias("avg_rating"))
    return per_customer.join(metrics.select("customer_id", "frequency"), "customer_id")


def rating_frequency_corr(ratings: DataFrame) -> DataFrame:
    """Pearson correlation of mean rating and frequency; NULL below two customers or for a constant."""
    x, y = F.col("avg_rating"), F.col("frequency").cast("double")
    return ratings.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"))


def rating_by_repeat(ratings: DataFrame) -> DataFrame:
    """Mean of the per-customer mean ratings, repeat purchasers (frequency > 1) against the rest."""
    return (ratings.groupBy((F.col("frequency") > 1).alias("is_repeat_purchaser"))
            .agg(F.avg("avg_rating").alias("avg_rating")))


def rating_box_stats(ratings: DataFrame) -> DataFrame:
    """Box-plot numbers of the per-customer mean ratings for repeat and one-time purchasers.

    Quartiles are the interpolated ones; whiskers are the furthest values
    within 1.5 IQR of the quartiles. The per-group quartiles (one row per
    group, two groups) are broadcast back to the customers.
    """
    values = ratings.select((F.col("frequency") > 1).alias("is_repeat_purchaser"), F.col("avg_rating").alias("v"))
    quartiles = values.groupBy("is_repeat_purchaser").agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    fences = quartiles.select(
        "is_repeat_purchaser",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        (F.col("q")[0] - F.lit(1.5) * (F.col("q")[2] - F.col("q")[0])).alias("lo"),
        (F.col("q")[2] + F.lit(1.5) * (F.col("q")[2] - F.col("q")[0])).alias("hi"))
    v = F.col("v")
    return (values.join(F.broadcast(fences), "is_repeat_purchaser")
            .groupBy("is_repeat_purchaser", "q1", "median", "q3")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
                 F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("n_outliers"))
            .select("is_repeat_purchaser", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"))


def device_country_conversion(web_sessions: DataFrame, customers: DataFrame, shop_orders: DataFrame,
                              min_customers: int = 20, n: int = 10) -> DataFrame:
    """Share of each (device, country)'s identified visitors who have a completed order, top ``n``.

    Sessions are reduced to distinct (customer, device) visitors before the
    join, so repeat visits never travel through it.
    """
    visitors = (web_sessions.where(F.col("device").isNotNull() & F.col("customer_id").isNotNull())
                .select("customer_id", "device").distinct()
                .join(customers.select("customer_id", "country"), "customer_id"))
    buyers = completed_orders(shop_orders).select("customer_id").distinct().withColumn("_buyer", F.lit(1))
    groups = (visitors.join(buyers, "customer_id", "left")
              .groupBy("device", "country")
              .agg(F.count(F.lit(1)).alias("session_customers"), F.count("_buyer").alias("purchasers")))
    return (groups.where(F.col("session_customers") >= min_customers)
            .withColumn("conversion_rate", F.col("purchasers") / F.col("session_customers"))
            .orderBy(F.desc("conversion_rate"), "device", "country").limit(n)
            .withColumn("label", F.concat_ws(" / ", "device", "country")))


def revenue_overstatement(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Revenue of every status against completed orders only, and the overstatement in percent."""
    return overstatement_of_lines(dedup_order_items(order_items), shop_orders)


def overstatement_of_lines(lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """``revenue_overstatement`` of lines without repeats."""
    per_order = lines.groupBy("order_id").agg(F.sum(net_revenue()).alias("revenue"))
    joined = per_order.join(shop_orders.select("order_id", "status"), "order_id")
    totals = joined.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(EXACT).alias("naive_total"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("revenue"))), F.lit(0)).cast(EXACT)
        .alias("cleaned_total"))
    pct = F.when(F.col("cleaned_total") != 0,
                 F.lit(100.0) * (F.col("naive_total") - F.col("cleaned_total")).cast("double")
                 / F.col("cleaned_total").cast("double"))
    return totals.withColumn("pct_overstatement", pct)


def order_status_mix(shop_orders: DataFrame) -> DataFrame:
    """Percentage of orders per status exactly as written (NULL left out)."""
    counts = shop_orders.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("status", (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))


# Reference SQL (DuckDB dialect) for the tests.

CUSTOMER_RATINGS_CTE = RFM_METRICS_CTE + """, ratings AS (
    SELECT r.customer_id, r.avg_rating, s.frequency
    FROM (SELECT customer_id, AVG(rating) AS avg_rating FROM reviews GROUP BY customer_id) r
    JOIN segments s ON s.customer_id = r.customer_id
)"""

SEGMENT_REVENUE_SQL = ("WITH" + RFM_METRICS_CTE
                       + " SELECT segment, CAST(SUM(monetary) AS DECIMAL(38,4)) AS revenue FROM segments GROUP BY segment")

SEGMENT_DEMOGRAPHICS_SQL = "WITH" + RFM_METRICS_CTE + """, cc AS (
    SELECT customer_id, country, COALESCE(age, (SELECT median(age) FROM customers)) AS age,
           COALESCE(gender, 'Unknown') AS gender
    FROM customers
), joined AS (
    SELECT s.segment, cc.* FROM segments s JOIN cc ON cc.customer_id = s.customer_id
), countries AS (
    SELECT segment, country,
           ROW_NUMBER() OVER (PARTITION BY segment ORDER BY COUNT(*) DESC, country) AS pos
    FROM joined GROUP BY segment, country
)
SELECT j.segment, CAST(round(CAST(AVG(j.age) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_age,
       MIN(c.country) AS top_country,
       CAST(round(CAST(AVG(CASE WHEN j.gender = 'F' THEN 1.0 ELSE 0.0 END) AS DECIMAL(38,12)), 2) AS DOUBLE)
           AS pct_female
FROM joined j JOIN countries c ON c.segment = j.segment AND c.pos = 1
GROUP BY j.segment
"""

EFFECTIVE_MARGIN_SQL = """
WITH lines AS (
    SELECT order_id, product_id, quantity, unit_price, discount
    FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount
), per_category AS (
    SELECT p.category,
           CAST(SUM(CAST(l.quantity * l.unit_price * (1 - l.discount) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS net_revenue,
           CAST(SUM(COALESCE(l.quantity * p.cost, 0)) AS DECIMAL(38,2)) AS net_cost
    FROM lines l JOIN products p ON p.product_id = l.product_id
    WHERE p.category IS NOT NULL
    GROUP BY p.category
)
SELECT category, net_revenue, net_cost,
       CASE WHEN net_revenue <> 0
            THEN 100.0 * CAST(net_revenue - net_cost AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS effective_margin_pct
FROM per_category
"""

RATING_FREQUENCY_CORR_SQL = "WITH" + CUSTOMER_RATINGS_CTE + """
SELECT COUNT(*) AS n_customers,
       covar_samp(avg_rating, CAST(frequency AS DOUBLE))
         / NULLIF(stddev_samp(avg_rating) * stddev_samp(CAST(frequency AS DOUBLE)), 0) AS correlation
FROM ratings
"""

RATING_BY_REPEAT_SQL = "WITH" + CUSTOMER_RATINGS_CTE + """
SELECT frequency > 1 AS is_repeat_purchaser, AVG(avg_rating) AS avg_rating FROM ratings GROUP BY 1
"""

RATING_BOX_STATS_SQL = "WITH" + CUSTOMER_RATINGS_CTE + """, v AS (
    SELECT frequency > 1 AS is_repeat_purchaser, avg_rating AS v FROM ratings
), q AS (
    SELECT is_repeat_purchaser, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY 1
)
SELECT q.is_repeat_purchaser, COUNT(*) AS n, q.q1, q.median, q.q3,
       MIN(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_low,
       MAX(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_high,
       COUNT(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM v JOIN q ON q.is_repeat_purchaser = v.is_repeat_purchaser
GROUP BY q.is_repeat_purchaser, q.q1, q.median, q.q3
"""

DEVICE_COUNTRY_CONVERSION_SQL = """
WITH visitors AS (
    SELECT DISTINCT s.device, c.country, s.customer_id
    FROM web_sessions s JOIN customers c ON c.customer_id = s.customer_id
    WHERE s.device IS NOT NULL
), buyers AS (
    SELECT DISTINCT customer_id FROM shop_orders WHERE status = 'completed'
), groups AS (
    SELECT v.device, v.country, COUNT(*) AS session_customers, COUNT(b.customer_id) AS purchasers
    FROM visitors v LEFT JOIN buyers b ON b.customer_id = v.customer_id
    GROUP BY v.device, v.country
)
SELECT device, country, session_customers, purchasers,
       CAST(purchasers AS DOUBLE) / session_customers AS conversion_rate, device || ' / ' || country AS label
FROM groups WHERE session_customers >= 20
ORDER BY conversion_rate DESC, device, country
LIMIT 10
"""

REVENUE_OVERSTATEMENT_SQL = """
WITH lines AS (
    SELECT order_id, CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,4)) AS net_revenue
    FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount
), totals AS (
    SELECT CAST(COALESCE(SUM(l.net_revenue), 0) AS DECIMAL(38,4)) AS naive_total,
           CAST(COALESCE(SUM(l.net_revenue) FILTER (WHERE o.status = 'completed'), 0) AS DECIMAL(38,4)) AS cleaned_total
    FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
)
SELECT naive_total, cleaned_total,
       CASE WHEN cleaned_total <> 0
            THEN 100.0 * CAST(naive_total - cleaned_total AS DOUBLE) / CAST(cleaned_total AS DOUBLE) END
           AS pct_overstatement
FROM totals
"""

ORDER_STATUS_MIX_SQL = """
SELECT status, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM shop_orders WHERE status IS NOT NULL GROUP BY status
"""
