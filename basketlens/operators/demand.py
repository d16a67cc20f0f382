"""Units of each product that will sell in the months to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import month_start
from basketlens.operators.timeseries import completed_lines

MONTHS_AHEAD = 3


def monthly_units(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Units bought per product and month in completed orders, returns left out; months without any have no row."""
    return (completed_lines(order_items, shop_orders).where(F.col("quantity") > 0)
            .groupBy("product_id", month_start("order_date").alias("month")).agg(F.sum("quantity").alias("units")))


def demand_forecast(order_items: DataFrame, shop_orders: DataFrame, as_of: str) -> DataFrame:
    """Units expected per product in each of the three months after ``as_of``, the last day of a month.

    Most products sell too few units for a season or trend of their own. So the
    whole shop's demand is foretold, as the same month a year before times
    the growth of the last twelve months over the twelve before, and each product
    gets its share of the last two years' units. With less than two years of
    orders there is no growth, and without sales in the month a year before
    the mean month stands in. Later orders are dropped first. A product that
    has sold at all is listed, with 0 units if not in the last two years.
    """
    end = F.lit(as_of).cast("date")
    first = F.trunc(end, "month")
    past = monthly_units(order_items, shop_orders.where(F.col("order_date") <= end))

    def units(begin: int, months: int = 1) -> Column:
        """Sum over some months, the first of them ``begin`` months before the month of ``as_of``."""
        age = F.months_between(first, "month")
        return F.coalesce(F.sum(F.when((age <= begin) & (age > begin - months), F.col("units"))), F.lit(0))

    per_product = past.groupBy("product_id").agg(
        F.min("month").alias("since"), units(23, 24).alias("two_years"), units(11, 12).alias("year"),
        *[units(11 - k).alias(f"before_{k}") for k in range(MONTHS_AHEAD)])
    year, two_years = F.sum("year"), F.sum("two_years")
    grown = F.when((F.min("since") <= F.add_months(first, -23)) & (two_years > year), year / (two_years - year)).otherwise(1.0)
    months = [F.struct(F.add_months(first, k + 1).alias("month"),
                       F.when(F.sum(f"before_{k}") > 0, F.sum(f"before_{k}") * grown).otherwise(year / 12).alias("units"))
              for k in range(MONTHS_AHEAD)]
    shop = per_product.select(F.struct(two_years.alias("two_years"), F.array(*months).alias("months"))).scalar()
    return (per_product.select("product_id", "two_years", shop.alias("shop"))
            .select("product_id", F.coalesce(F.try_divide("two_years", "shop.two_years"), F.lit(0.0)).alias("share"),
                    F.explode("shop.months").alias("ahead"))
            .select("product_id", "ahead.month", (F.col("share") * F.col("ahead.units")).alias("units")))


def forecast_quality(forecast: DataFrame, order_items: DataFrame, shop_orders: DataFrame, as_of: str) -> DataFrame:
    """How near the forecasts came to what was sold, in one row.

    ``error_ratio`` compares the summed absolute errors with those of each
    product's mean month over the year up to ``as_of``; ``total_ratio``
    divides all units foretold by all units sold.
    """
    end = F.lit(as_of).cast("date")
    sold = monthly_units(order_items, shop_orders)
    year = (sold.where((F.col("month") <= end) & (F.col("month") > F.add_months(end, -12)))
            .groupBy("product_id").agg((F.sum("units") / 12).alias("mean")))
    judged = (forecast.join(sold.withColumnRenamed("units", "sold"), ["product_id", "month"], "left")
              .join(year, "product_id", "left").fillna(0, ["sold", "mean"]))
    return judged.agg(F.count_distinct("product_id").alias("products"),
                      F.try_divide(F.sum(F.abs(F.col("units") - F.col("sold"))),
                                   F.sum(F.abs(F.col("mean") - F.col("sold")))).alias("error_ratio"),
                      F.try_divide(F.sum("units"), F.sum("sold")).alias("total_ratio"))
