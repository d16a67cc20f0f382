"""Reports built on other reports, approximate variants and the summary document."""

import bisect
import datetime

import pytest
from pyspark.sql import functions as F

from basketlens.operators import legacy
from basketlens.plans import jobs
from basketlens.sources.tables import ShopTables
from tests.support import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_riskiest_products(spark, root):
    products = rows_by(ShopTables(spark, root).products, "product_id")
    risk = [r for r in jobs.stockout_risk(spark, root).collect() if r.product_id in products]
    worst = sorted(risk, key=lambda r: (-r.stockout_probability, r.product_id))[:5]
    found = jobs.top_stockout_risk(spark, root).collect()
    assert [r.product_id for r in found] == [r.product_id for r in worst]
    for r, expected in zip(found, worst):
        assert r.asDict() == expected.asDict() | {c: products[r.product_id][c] for c in ("name", "category")}


def test_stockout_risk_of_the_most_wanted_products(spark, root):
    wanted = sorted(jobs.demand_stats(spark, root).collect(), key=lambda r: (-r.mean_monthly_demand, r.product_id))[:3]
    stock = {r.SKU: r.in_stock_units for r in ShopTables(spark, root).supplier_catalog.collect()}
    risk = rows_by(jobs.stockout_risk(spark, root), "product_id")
    found = rows_by(jobs.top_demand_stockout(spark, root), "product_id")
    assert found.keys() == {r.product_id for r in wanted if stock.get(r.product_id) is not None}
    for r in wanted:
        if r.product_id in found:
            assert found[r.product_id]["mean_monthly_demand"] == r.mean_monthly_demand
            assert found[r.product_id]["stockout_probability"] == risk[r.product_id]["stockout_probability"]


def test_whole_legacy_cleaning(spark):
    rows = [("  ANN O'NEIL ", " Ann@X.org", "2024-03-10", "Bonn", "Premium"), ("ann o'neil", "ANN@x.org ", "April 09, 2024", None, "Premium"),
            ("Bob", "bob@x.org", "01/25/2024", None, None), ("bob", "bob@x.org", "unknown", "Graz", None),
            ("Test User", "t@x.org", "2024-01-01", None, None), ("Cy", "cy@TEST.org", "2024-01-01", None, None),
            (None, None, None, None, None), ("Guest 1", None, "23-Jul-2020", None, None), ("Guest 2", None, "23-Jul-2021", None, None)]
    raw = spark.createDataFrame(rows, "customer_name string, email_addr string, signup_dt string, home_city string, marketing_segment string")
    found = {(r.email_clean, r.name_clean, r.signup_date, r.city) for r in legacy.clean_legacy_customers(raw).collect()}
    assert found == {("ann@x.org", "Ann O'Neil", datetime.date(2024, 4, 9), None), ("bob@x.org", "Bob", None, "Graz"),
                     (None, "Guest 2", datetime.date(2021, 7, 23), None)}


def test_clean_products_joins_flags_and_catalog(spark, root):
    flags = rows_by(jobs.flag_price_outliers(spark, root), "product_id")
    merged = rows_by(jobs.merge_product_catalog(spark, root), "product_id")
    found = rows_by(jobs.clean_products(spark, root), "product_id")
    assert found.keys() == merged.keys()
    for product, row in found.items():
        assert row["price_outlier"] == flags.get(product, {}).get("price_outlier")
        assert all(row[c] == merged[product][c] for c in merged[product])


def test_approximate_variants_stay_within_their_error(spark):
    root = data_root("sf0.01")
    t = ShopTables(spark, root)
    ages = sorted(r.age for r in t.customers.where("age IS NOT NULL").select("age").collect())
    filled = {r.age for r in jobs.approx_median_age_imputation(spark, root).where("age_was_missing").collect()}
    assert len(filled) == 1
    middle = filled.pop()
    assert bisect.bisect_left(ages, middle) <= len(ages) * 0.5001 + 1 and bisect.bisect_right(ages, middle) >= len(ages) * 0.4999 - 1
    prices = jobs.approx_price_outliers(spark, root).collect()
    ordered = sorted(r.unit_price for r in prices)
    for name, share in (("q1", 0.25), ("q3", 0.75)):
        assert abs(bisect.bisect_left(ordered, prices[0][name]) / len(ordered) - share) < 0.02
    for r in prices:
        reach = (r.q3 - r.q1) * 3 / 2
        assert r.price_outlier == (r.unit_price < r.q1 - reach or r.unit_price > r.q3 + reach)
    exact = {tuple(r)[0]: tuple(r)[1] for r in jobs.weekly_active_customers(spark, root).collect()}
    rough = {tuple(r)[0]: tuple(r)[1] for r in jobs.approx_weekly_active_customers(spark, root).collect()}
    assert exact.keys() == rough.keys() and all(abs(rough[w] - n) <= max(3, 0.15 * n) for w, n in exact.items())


def test_summary_document_holds_the_reports(spark, root):
    document = jobs.business_summary_document(spark, root).first()

    def same(part, job):
        assert sorted(map(repr, map(tuple, part))) == sorted(repr(tuple(r)) for r in job(spark, root).collect())

    same(document.q1_segments.revenue, jobs.segment_revenue)
    same(document.q2_seasonality.peak_trough, jobs.revenue_peak_trough)
    same(document.q3_margin, jobs.effective_margin)
    same(document.q4_ratings.by_repeat, jobs.rating_by_repeat)
    same(document.q5_conversion, jobs.device_country_conversion)
    same(document.q7_stockout_risk, jobs.top_stockout_risk)
    same([document.q8_data_quality], jobs.revenue_overstatement)
    assert [r.month for r in document.q6_forecast.fitted] == sorted(
        r.month for r in jobs.fitted_trend(spark, root).select(F.col("month")).collect())
