"""RFM (recency, frequency, monetary) metrics, quintile scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import EXACT
from basketlens.sources.stages import cut_lineage
from basketlens.functions.stats import count_at_or_below, exact_quantiles, selected_quantiles
from basketlens.operators.timeseries import COMPLETED_LINES_CTE

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment labels by total RFM score (3..15), highest threshold first.
SEGMENTS = ((13, "Champions"), (10, "Loyal"), (7, "At Risk"))
LOWEST_SEGMENT = "Lost"


def order_revenues(lines: DataFrame) -> DataFrame:
    """One row per order of cleaned lines: customer, date and net revenue. Lines lie together by order already."""
    return lines.groupBy("order_id", "customer_id", "order_date").agg(F.sum("net_revenue").alias("revenue"))


def totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Latest order date, number of orders and net revenue per key."""
    return orders.groupBy(*keys).agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("frequency"),
                                     F.sum("revenue").cast(EXACT).alias("monetary"))


def with_recency(per_customer: DataFrame) -> DataFrame:
    """Add the days from each customer's latest order to the day after the latest of all."""
    reference = F.date_add(per_customer.select(F.max("last_order_date")).scalar(), 1)
    return per_customer.withColumn("recency", F.datediff(reference, F.col("last_order_date")).cast("int"))


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Per customer: latest order date, distinct orders, net revenue and recency in days.

    ``lines`` are cleaned lines of completed orders (see ``completed_lines``).
    Recency counts days to the day after the latest order date of all lines,
    so it is at least 1. Lines are first reduced per order; their input is
    already partitioned by ``order_id``, so that step needs no shuffle. The
    per-customer table is checkpointed: the reference date, the quintile
    cutoffs and the scores all read it instead of re-reading the lines.
    """
    return with_recency(cut_lineage(totals(order_revenues(lines), "customer_id")))


def rfm_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary 1..5 against exact interpolated quintile cutoffs.

    Score = 1 + number of cutoffs <= value (ties share a score, scores can be
    skipped); recency is reversed (6 - score) since recent is better.
    """
    cutoffs = rfm.select(F.struct(
        exact_quantiles("recency", QUINTILES, 6).alias("r"),
        exact_quantiles("frequency", QUINTILES, 6).alias("f"),
    )).scalar()
    # Monetary values are nearly all distinct: select its cutoffs exactly without one task
    # holding every value (recency and frequency have few distinct values).
    money_cuts = F.array(*[F.lit(c).cast("decimal(38,6)") for c in selected_quantiles(rfm, "monetary", QUINTILES)])
    cut = F.col("_cut")
    return (rfm.withColumn("_cut", cutoffs).withColumns({
        "r_score": (F.lit(5) - count_at_or_below(F.col("recency"), cut["r"], len(QUINTILES))).cast("int"),
        "f_score": (F.lit(1) + count_at_or_below(F.col("frequency"), cut["f"], len(QUINTILES))).cast("int"),
        "m_score": (F.lit(1) + count_at_or_below(F.col("monetary"), money_cuts, len(QUINTILES))).cast("int"),
    }).drop("_cut"))


def segment_label(score: F.Column) -> F.Column:
    label = None
    for threshold, name in SEGMENTS:
        label = F.when(score >= threshold, name) if label is None else label.when(score >= threshold, name)
    return label.otherwise(LOWEST_SEGMENT)


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Metrics, quintile scores, total score and segment label per purchasing customer."""
    return label_segments(rfm_metrics(lines))


def label_segments(metrics: DataFrame) -> DataFrame:
    """Quintile scores, total score and segment label for RFM metrics."""
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return (rfm_quintile_scores(metrics).withColumn("rfm_score", total)
            .withColumn("segment", segment_label(F.col("rfm_score")))
            .select("customer_id", "last_order_date", "frequency", "monetary", "recency",
                    "r_score", "f_score", "m_score", "rfm_score", "segment"))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "segment")


def segment_migration(lines: DataFrame, earlier: str = "2023-12-31", later: str = "2024-12-31") -> DataFrame:
    """Customers whose segment at the later cut-off date differs from the one at the earlier date.

    Each segmentation only knows the orders up to its date, so the quintile
    cutoffs move too: a customer can change segment without ordering.
    """
    days = F.array(*[F.lit(day).cast("date") for day in {earlier, later}])
    known = order_revenues(lines).withColumn("cutoff", F.explode(F.filter(days, lambda day: F.col("order_date") <= day)))
    # Both dates' totals come from one pass over the lines.
    per_date = cut_lineage(totals(known, "cutoff", "customer_id"))

    def segments_at(day: str, name: str) -> DataFrame:
        metrics = with_recency(per_date.where(F.col("cutoff") == F.lit(day).cast("date")).drop("cutoff"))
        return label_segments(metrics).select("customer_id", F.col("segment").alias(name))

    return (segments_at(earlier, "segment_before").join(segments_at(later, "segment_after"), "customer_id")
            .where(F.col("segment_before") != F.col("segment_after")))


# Reference SQL (DuckDB dialect) for the tests.


RFM_METRICS_CTE = COMPLETED_LINES_CTE + """, rfm_base AS (
    SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS frequency,
           CAST(SUM(net_revenue) AS DECIMAL(38,4)) AS monetary
    FROM completed_lines GROUP BY customer_id
), rfm AS (
    SELECT *, CAST(date_diff('day', last_order_date, (SELECT MAX(order_date) FROM completed_lines) + 1) AS INTEGER)
              AS recency
    FROM rfm_base
), cutoffs AS (
    SELECT list_transform(quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]),
                          lambda x: CAST(round(x, 6) AS DECIMAL(28,6))) AS r,
           list_transform(quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]),
                          lambda x: CAST(round(x, 6) AS DECIMAL(28,6))) AS f,
           list_transform(quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]),
                          lambda x: CAST(round(x, 6) AS DECIMAL(28,6))) AS m
    FROM rfm
), scored AS (
    SELECT rfm.*,
           CAST(5 - len(list_filter(c.r, lambda x: x <= rfm.recency)) AS INTEGER) AS r_score,
           CAST(1 + len(list_filter(c.f, lambda x: x <= rfm.frequency)) AS INTEGER) AS f_score,
           CAST(1 + len(list_filter(c.m, lambda x: x <= rfm.monetary)) AS INTEGER) AS m_score
    FROM rfm, cutoffs c
), segments AS (
    SELECT customer_id, last_order_date, frequency, monetary, recency, r_score, f_score, m_score,
           r_score + f_score + m_score AS rfm_score,
           CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
                WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
                WHEN r_score + f_score + m_score >= 7 THEN 'At Risk' ELSE 'Lost' END AS segment
    FROM scored
)"""

RFM_METRICS_SQL = "WITH" + RFM_METRICS_CTE + " SELECT customer_id, last_order_date, frequency, monetary, recency FROM rfm"
RFM_QUINTILE_SCORES_SQL = "WITH" + RFM_METRICS_CTE + " SELECT customer_id, r_score, f_score, m_score FROM scored"
RFM_SEGMENTS_SQL = "WITH" + RFM_METRICS_CTE + " SELECT * FROM segments"
SEGMENT_COUNTS_SQL = "WITH" + RFM_METRICS_CTE + " SELECT segment, COUNT(*) AS n FROM segments GROUP BY segment"
