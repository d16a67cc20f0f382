"""Monthly demand statistics, reorder points and Monte Carlo stockout risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import month_start
from basketlens.functions.money import round_half_up
from basketlens.functions.stats import stratified_normal_draws
from basketlens.operators.timeseries import COMPLETED_LINES_CTE

SAFETY_FACTOR = 1.65   # about the 95th percentile of the normal distribution
TRIALS = 5000
SEED = 42


def demand_stats(lines: DataFrame) -> DataFrame:
    """Mean and sample deviation of monthly units per product, over months with sales (at least two)."""
    monthly = (lines.where(F.col("quantity") > 0)
               .groupBy("product_id", month_start("order_date").alias("month"))
               .agg(F.sum("quantity").alias("units")))
    return (monthly.groupBy("product_id").agg(
                F.count(F.lit(1)).alias("months"),
                F.avg("units").alias("mean_monthly_demand"),
                F.stddev_samp("units").alias("std_monthly_demand"))
            .where(F.col("months") >= 2))


def _reorder_point() -> F.Column:
    return round_half_up(F.col("mean_monthly_demand") + F.lit(SAFETY_FACTOR) * F.col("std_monthly_demand"), 1)


def reorder_points(stats: DataFrame) -> DataFrame:
    """``mean + 1.65 * std`` of monthly demand, one decimal."""
    return stats.select("product_id", _reorder_point().alias("recommended_reorder_point"))


def demand_draws(spark, trials: int = TRIALS, seed: int = SEED) -> F.Column:
    """The ``trials`` standard normal draws as one array, a scalar subquery.

    Its size is the trial count, a parameter, never the data; every product
    is evaluated against the same draws (common random numbers).
    """
    draws = spark.range(trials).select(stratified_normal_draws(F.col("id"), trials, seed).alias("z"))
    return draws.select(F.array_sort(F.collect_list("z"))).scalar()


def _with_risk(df: DataFrame, draws: F.Column, trials: int) -> DataFrame:
    # The draws are projected as a column first: a subquery may not sit inside a lambda.
    mean, std, stock = F.col("mean_monthly_demand"), F.col("std_monthly_demand"), F.col("stock")
    exceed = F.size(F.filter("_draws", lambda z: F.greatest(F.lit(0.0), mean + std * z) > stock))
    p = exceed.cast("double") / F.lit(float(trials))
    half = F.lit(1.96) * F.sqrt(F.col("_p") * (F.lit(1.0) - F.col("_p")) / F.lit(float(trials)))
    return (df.withColumn("_draws", draws)
            .withColumn("_p", p)
            .withColumns({
                "stockout_probability": round_half_up("_p", 4),
                "ci_95_lower": round_half_up(F.greatest(F.col("_p") - half, F.lit(0.0)), 4),
                "ci_95_upper": round_half_up(F.least(F.col("_p") + half, F.lit(1.0)), 4),
            })
            .drop("_draws", "_p"))


def _stock(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("SKU").alias("product_id"), F.col("in_stock_units").alias("stock"))


def stockout_risk(stats: DataFrame, catalog: DataFrame, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    """Share of simulated next-month demands ``max(0, Normal(mean, std))`` strictly above stock.

    One row per product with demand history and a catalog row. The interval
    is ``p +/- 1.96 sqrt(p (1 - p) / trials)`` clipped to [0, 1]. NULL stock
    gives 0. The trials run inside each row's expression (an array filter),
    so the work is products x trials comparisons with no join.
    """
    draws = demand_draws(stats.sparkSession, trials, seed)
    risk = _with_risk(stats.join(_stock(catalog), "product_id"), draws, trials)
    return (risk.select("product_id", "stock", round_half_up("mean_monthly_demand", 1).alias("mean_monthly_demand"),
                        "stockout_probability", "ci_95_lower", "ci_95_upper",
                        _reorder_point().alias("recommended_reorder_point"))
            .orderBy(F.desc("stockout_probability"), "product_id"))


def top_stockout_risk(risk: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` riskiest products with name and category (ties to the smaller id)."""
    return (risk.join(products.select("product_id", "name", "category"), "product_id")
            .orderBy(F.desc("stockout_probability"), "product_id").limit(n)
            .select("product_id", "name", "category", "stock", "mean_monthly_demand", "stockout_probability",
                    "ci_95_lower", "ci_95_upper", "recommended_reorder_point"))


def top_demand_stockout(stats: DataFrame, catalog: DataFrame, n: int = 3, trials: int = TRIALS,
                        seed: int = SEED) -> DataFrame:
    """Risk of the ``n`` highest-demand products, chosen before stock is looked at.

    Products without a catalog row or with NULL stock are then dropped, so
    fewer than ``n`` rows may remain. The mean is left unrounded.
    """
    draws = demand_draws(stats.sparkSession, trials, seed)
    top = stats.orderBy(F.desc("mean_monthly_demand"), "product_id").limit(n)
    stocked = top.join(_stock(catalog), "product_id", "left").where(F.col("stock").isNotNull())
    return (_with_risk(stocked, draws, trials)
            .select("product_id", "stock", "mean_monthly_demand", "stockout_probability",
                    "ci_95_lower", "ci_95_upper"))


# Reference SQL (DuckDB dialect) for the tests. Stockout probabilities are Monte Carlo estimates and
# are checked against the exact normal tail instead.


DEMAND_STATS_CTE = COMPLETED_LINES_CTE + """, monthly_units AS (
    SELECT product_id, date_trunc('month', order_date) AS month, CAST(SUM(quantity) AS BIGINT) AS units
    FROM completed_lines WHERE quantity > 0 GROUP BY 1, 2
), stats AS (
    SELECT product_id, COUNT(*) AS months, AVG(units) AS mean_monthly_demand,
           stddev_samp(units) AS std_monthly_demand
    FROM monthly_units GROUP BY product_id HAVING COUNT(*) >= 2
)"""

DEMAND_STATS_SQL = "WITH" + DEMAND_STATS_CTE + " SELECT * FROM stats"
REORDER_POINTS_SQL = ("WITH" + DEMAND_STATS_CTE
                      + " SELECT product_id, CAST(round(CAST(mean_monthly_demand + 1.65 * std_monthly_demand"
                        " AS DECIMAL(38,12)), 1) AS DOUBLE) AS recommended_reorder_point FROM stats")
