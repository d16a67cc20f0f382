"""Saved tables that are rewritten: without erased customers, and month by month."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketlens.plans import erasure, jobs, sales_months
from basketlens.sources.stages import read_stage, remember
from basketlens.sources.tables import ShopTables
from tests.support import data_root


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_customers_leave_every_copy(spark, work_dir, scale):
    t = ShopTables(spark, data_root(scale))
    asked = {r.customer_id for r in t.shop_orders.select("customer_id").distinct().collect()
             if r.customer_id is not None and r.customer_id % 10 == 7}
    requests = spark.createDataFrame([(c,) for c in [*asked, *asked, None]], "customer_id bigint")
    report = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(t, requests, work_dir).collect()}

    people = t.customers.collect()
    emails = {r.email.strip().lower() for r in people if r.customer_id in asked and r.email and r.email.strip()}
    expected = {"customers": [r for r in people if r.customer_id not in asked],
                "legacy_customers": [r for r in t.legacy_customers.collect()
                                     if (r.email_addr or "").strip().lower() not in emails]}
    for name, kept in expected.items():
        assert rows(read_stage(spark, work_dir, name)) == sorted(repr(tuple(r)) for r in kept)
        assert report[name] == (t.read(name).count() - len(kept), 0, len(kept)) and report[name][0] > 0
    for name in ("shop_orders", "reviews", "web_sessions"):
        before = t.read(name)
        lost = {"customer_id", "review_text"}
        wanted = [tuple(None if r.customer_id in asked and c in lost else r[c] for c in before.columns) for r in before.collect()]
        assert rows(read_stage(spark, work_dir, name)) == sorted(map(repr, wanted))
        assert report[name] == (0, before.where(F.col("customer_id").isin(asked)).count(), before.count())


def month_files(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder, "sales").glob("month=*/*.parquet")}


def test_late_orders_rewrite_only_their_months(spark, work_dir):
    t = ShopTables(spark, data_root("sf0.001"))
    fact = jobs.sales_fact(spark, t.root)
    is_late = (F.col("order_date") >= F.lit("2024-07-01").cast("date")) & (F.col("order_id") % 5 == 2)
    late = fact.where(is_late)
    sales_months.create_months(fact.where(~is_late), work_dir)
    before = month_files(work_dir)
    months = {str(r.month) for r in sales_months.restate_months(late, work_dir).collect()}
    after = month_files(work_dir)
    assert months == {str(r.order_date)[:7] + "-01" for r in late.collect()}
    assert {p.parent.name[6:] for p in before if after.get(p) != before[p]} == months
    assert len(months) < len({p.parent for p in after})
    assert rows(read_stage(spark, work_dir, "sales").select(*fact.columns)) == rows(fact)

    sales_months.restate_months(late, work_dir)
    assert rows(read_stage(spark, work_dir, "sales").select(*fact.columns)) == rows(fact)


def test_a_stopped_restatement_is_completed_by_the_next(spark, work_dir):
    fact = jobs.sales_fact(spark, data_root("sf0.001"))
    late = fact.where(F.col("order_date") >= F.lit("2024-12-01").cast("date"))
    sales_months.create_months(fact, work_dir)
    sales_months.restate_months(late, work_dir)
    # As if the run had stopped after it removed the old month: December is gone, its new rows lie beside the table.
    for path in Path(work_dir, "sales", "month=2024-12-01").iterdir():
        path.unlink()
    remember(spark, work_dir, sales_months.PENDING, {"ready": True})
    sales_months.restate_months(late.where("false"), work_dir)
    assert rows(read_stage(spark, work_dir, "sales").select(*fact.columns)) == rows(fact)


def test_restated_months_equal_sales_of_all_orders_at_once(spark):
    root = data_root("odd")
    orders = ShopTables(spark, root).shop_orders
    parts = [orders.where(F.col("order_id") % 3 == k) for k in (0, 1, 2)]
    found = {r.month: (r.lines, r.net_revenue) for r in jobs.restate_sales_months(spark, root, parts).collect()}
    whole = (jobs.sales_fact(spark, root).groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.count("*").alias("lines"), F.sum("net_revenue").alias("net_revenue")))
    assert found == {r.month: (r.lines, r.net_revenue) for r in whole.collect()}
