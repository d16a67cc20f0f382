"""Monthly and weekly series: category by month revenue, weekly active customers and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import month_start, week_ending
from basketlens.functions.money import EXACT
from basketlens.operators.cleaning import clean_order_items, completed_orders
from basketlens.sources.stages import cut_lineage


def completed_lines(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Cleaned lines (returns kept, netted) of completed orders, with customer and order date.

    This is the fact most analyses share; a batch run writes it once and reuses it.
    """
    orders = completed_orders(shop_orders).select("order_id", "customer_id", "order_date")
    return clean_order_items(order_items).join(orders, "order_id")


def category_month_cells(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, month) for the pairs that have lines; NULL categories drop out."""
    per_product_month = (lines.groupBy("product_id", month_start("order_date").alias("month"))
                         .agg(F.sum("net_revenue").alias("revenue")))
    return (per_product_month
            .join(products.select("product_id", "category").where(F.col("category").isNotNull()), "product_id")
            .groupBy("category", "month").agg(F.sum("revenue").cast(EXACT).alias("revenue")))


def zero_filled_grid(cells: DataFrame, key: str, period: str, step: str) -> DataFrame:
    """Complete ``cells`` to every (key, period) over the periods observed anywhere, 0 where absent.

    The periods are generated per key with ``sequence`` between the global
    first and last period (two scalar subqueries), kept only where some key
    has a cell, and left-joined to the cells: no cross join, and the work is
    the size of the output grid. The cells (one row per key and period) are
    checkpointed first, so their inputs are read once.
    """
    cells = cut_lineage(cells)
    first, last = cells.select(F.min(period)).scalar(), cells.select(F.max(period)).scalar()
    observed = cells.select(period).distinct()
    grid = (cells.select(key).distinct()
            .select(key, F.explode(F.sequence(first, last, F.expr(f"interval {step}"))).alias(period))
            .join(observed, period, "left_semi"))
    return (grid.join(cells, [key, period], "left")
            .select(key, period, F.coalesce(F.col("revenue"), F.lit(0).cast(EXACT)).alias("revenue")))


def category_month_revenue(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue of completed orders per category and month, zero-filled over all observed months."""
    return category_month_from_lines(completed_lines(order_items, shop_orders), products)


def category_month_from_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    return zero_filled_grid(category_month_cells(lines, products), "category", "month", "1 month")


def category_month_wide(long: DataFrame) -> DataFrame:
    """Presentation form: one row per category, one column per ``yyyy-MM``.

    The month list is read from the long table (it is bounded by the calendar,
    not the data) so the pivot needs no extra distinct pass.
    """
    months = [r[0] for r in long.select(F.date_format("month", "yyyy-MM")).distinct().orderBy(1).collect()]
    return (long.withColumn("ym", F.date_format("month", "yyyy-MM"))
            .groupBy("category").pivot("ym", months).agg(F.first("revenue"))
            .fillna(0))


def monthly_revenue(category_month: DataFrame) -> DataFrame:
    """Total per month of the category by month table.

    The grid only holds months that have lines, so months without lines are absent.
    """
    return category_month.groupBy("month").agg(F.sum("revenue").cast(EXACT).alias("revenue"))


def monthly_revenue_from_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly net revenue straight from completed lines (same rows as via the grid)."""
    return (category_month_cells(lines, products).groupBy("month")
            .agg(F.sum("revenue").cast(EXACT).alias("revenue")))


def _calendar_weeks(weekly: DataFrame) -> DataFrame:
    first = weekly.select(F.min("week_ending")).scalar()
    last = weekly.select(F.max("week_ending")).scalar()
    return weekly.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week_ending"))


def weekly_active_customers(web_sessions: DataFrame, approximate: bool = False,
                            rsd: float = 0.01) -> DataFrame:
    """Distinct identified customers per Monday-to-Sunday week, labelled by its Sunday, empty weeks 0.

    The exact count deduplicates (week, customer) pairs map-side before the
    shuffle, so the corporate account's many visits cost one pair per week.
    ``approximate=True`` counts with HyperLogLog++ sketches instead.
    """
    sessions = web_sessions.select(week_ending("session_date").alias("week_ending"), "customer_id")
    counter = (F.approx_count_distinct("customer_id", rsd) if approximate
               else F.count_distinct("customer_id"))
    weekly = cut_lineage(sessions.groupBy("week_ending").agg(counter.alias("active_customers")))
    return (_calendar_weeks(weekly).join(weekly, "week_ending", "left")
            .select("week_ending", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")))


def rolling_revenue(monthly: DataFrame, window: int = 3) -> DataFrame:
    """Trailing mean over this and the previous ``window - 1`` rows; NULL until the frame is full.

    An unpartitioned window is fine here: it runs over one row per month.
    """
    frame = Window.orderBy("month").rowsBetween(-(window - 1), 0)
    mean = F.avg(F.col("revenue").cast("double")).over(frame)
    return monthly.select("month", "revenue",
                          F.when(F.count(F.lit(1)).over(frame) == window, mean).alias("rolling_avg"))


def revenue_peak_trough(monthly: DataFrame) -> DataFrame:
    """Best and worst month of revenue; the earliest month wins a tie."""
    best = F.min_by(F.struct("month", "revenue"), F.struct(-F.col("revenue"), F.col("month")))
    worst = F.min_by(F.struct("month", "revenue"), F.struct(F.col("revenue"), F.col("month")))
    both = monthly.agg(best.alias("peak"), worst.alias("trough"))
    return both.select(F.explode(F.array(
        F.struct(F.lit("peak").alias("kind"), F.col("peak.month").alias("month"), F.col("peak.revenue").alias("revenue")),
        F.struct(F.lit("trough").alias("kind"), F.col("trough.month").alias("month"), F.col("trough.revenue").alias("revenue")),
    )).alias("r")).select("r.*")


def seasonal_average(monthly: DataFrame) -> DataFrame:
    """Mean monthly revenue per calendar month name (January..December) across years."""
    return (monthly.groupBy(F.date_format("month", "MMMM").alias("calendar_month"))
            .agg(F.avg(F.col("revenue").cast("double")).alias("revenue"))
            .orderBy(F.desc("revenue")))


# Reference SQL (DuckDB dialect, raw tables as views under their own names) for the tests.

COMPLETED_LINES_CTE = """
lines AS (
    SELECT MIN(order_item_id) AS order_item_id, order_id, product_id, quantity, unit_price, discount
    FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount
), completed_lines AS (
    SELECT l.*, CAST(l.quantity * l.unit_price * (1 - l.discount) AS DECIMAL(38,4)) AS net_revenue,
           o.customer_id, o.order_date
    FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
    WHERE o.status = 'completed'
)"""

CATEGORY_MONTH_CELLS_CTE = COMPLETED_LINES_CTE + """, cells AS (
    SELECT p.category, CAST(date_trunc('month', c.order_date) AS DATE) AS month,
           CAST(SUM(c.net_revenue) AS DECIMAL(38,4)) AS revenue
    FROM completed_lines c JOIN products p ON p.product_id = c.product_id
    WHERE p.category IS NOT NULL
    GROUP BY 1, 2
)"""

MONTHLY_REVENUE_CTE = CATEGORY_MONTH_CELLS_CTE + """, monthly AS (
    SELECT month, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue FROM cells GROUP BY month
)"""

CATEGORY_MONTH_REVENUE_SQL = "WITH" + CATEGORY_MONTH_CELLS_CTE + """
SELECT g.category, g.month, CAST(COALESCE(cells.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM (SELECT c.category, m.month
      FROM (SELECT DISTINCT category FROM cells) c CROSS JOIN (SELECT DISTINCT month FROM cells) m) g
LEFT JOIN cells ON cells.category = g.category AND cells.month = g.month
"""

MONTHLY_REVENUE_SQL = "WITH" + MONTHLY_REVENUE_CTE + " SELECT month, revenue FROM monthly"

ROLLING_REVENUE_SQL = "WITH" + MONTHLY_REVENUE_CTE + """
SELECT month, revenue,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(CAST(revenue AS DOUBLE)) OVER w END AS rolling_avg
FROM monthly
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

REVENUE_PEAK_TROUGH_SQL = "WITH" + MONTHLY_REVENUE_CTE + """
SELECT * FROM (SELECT 'peak' AS kind, month, revenue FROM monthly ORDER BY revenue DESC, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'trough' AS kind, month, revenue FROM monthly ORDER BY revenue ASC, month LIMIT 1)
"""

SEASONAL_AVERAGE_SQL = "WITH" + MONTHLY_REVENUE_CTE + """
SELECT strftime(month, '%B') AS calendar_month, AVG(CAST(revenue AS DOUBLE)) AS revenue
FROM monthly GROUP BY 1
"""

WEEKLY_PAIRS_CTE = """
weeks AS (
    SELECT CAST(session_date AS DATE) + CAST((7 - isodow(CAST(session_date AS DATE))) AS INTEGER) AS week_ending,
           customer_id
    FROM web_sessions
), counts AS (
    SELECT week_ending, COUNT(DISTINCT customer_id) AS active_customers FROM weeks GROUP BY week_ending
)"""

WEEKLY_ACTIVE_CUSTOMERS_SQL = "WITH" + WEEKLY_PAIRS_CTE + """, calendar AS (
    SELECT CAST(unnest(generate_series(CAST(MIN(week_ending) AS TIMESTAMP), CAST(MAX(week_ending) AS TIMESTAMP),
                                       INTERVAL 7 DAY)) AS DATE) AS week_ending
    FROM weeks
)
SELECT c.week_ending, CAST(COALESCE(n.active_customers, 0) AS BIGINT) AS active_customers
FROM calendar c LEFT JOIN counts n ON n.week_ending = c.week_ending
"""
