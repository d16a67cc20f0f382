"""The demand forecast against the months that followed."""

import pytest
from pyspark.sql import functions as F

from basketlens.operators import demand
from basketlens.plans import jobs
from basketlens.sources.tables import ShopTables
from tests.support import data_root

AS_OF = "2024-09-30"


def test_forecast_beats_the_mean_month(spark):
    t = ShopTables(spark, data_root("sf0.1"))
    found = jobs.product_demand_forecast(spark, t.root)
    quality = demand.forecast_quality(found, t.order_items, t.shop_orders, AS_OF).first()
    assert quality.products >= 1000 and quality.error_ratio <= 0.85 and abs(quality.total_ratio - 1) <= 0.15


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_later_orders_change_no_forecast(spark, scale):
    t = ShopTables(spark, data_root(scale))
    past = t.shop_orders.where(F.col("order_date") <= F.lit(AS_OF).cast("date"))
    lines = t.order_items.join(past, "order_id", "left_semi")
    known, blind = ({(r.product_id, str(r.month)): r.units for r in demand.demand_forecast(*tables, AS_OF).collect()}
                    for tables in ((t.order_items, t.shop_orders), (lines, past)))
    products = {r.product_id for r in demand.monthly_units(lines, past).collect()}
    assert known == blind and all(units >= 0 for units in known.values())
    assert set(known) == {(p, month) for p in products for month in ("2024-10-01", "2024-11-01", "2024-12-01")}


def test_forecast_of_a_short_history(spark):
    """One month of sales: every coming month is a twelfth of it, shared by units; no sales, no forecast."""
    t = ShopTables(spark, data_root("sf0.001"))
    lines = spark.createDataFrame([(1, 1, 10, 9), (2, 1, 20, 3), (3, 1, 20, -1)],
                                  "order_item_id bigint, order_id bigint, product_id bigint, quantity int")
    lines = lines.withColumns({c: F.lit("1.00").cast("decimal(12,2)") for c in ("unit_price", "discount")})
    orders = spark.createDataFrame([(1, 5, "2024-09-03", "completed")],
                                   "order_id bigint, customer_id bigint, order_date string, status string")
    orders = orders.withColumn("order_date", F.col("order_date").cast("date"))
    found = demand.demand_forecast(lines, orders, AS_OF).collect()
    assert {(r.product_id, r.units) for r in found} == {(10, 0.75), (20, 0.25)} and len(found) == 6
    assert demand.demand_forecast(t.order_items, t.shop_orders, "2001-01-31").count() == 0
