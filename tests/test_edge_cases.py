"""Hand-built rows for the traps of each operator."""

import datetime as dt
import itertools
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.functions.dates import parse_mixed_date
from basketlens.functions.text import strip_spaces, title_case_runs
from basketlens.operators import (cleaning, forecast, insights, integration, inventory, legacy, rfm,
                                  sales, timeseries)
from basketlens.sources.schemas import (CUSTOMERS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS, SUPPLIER_CATALOG,
                                        WEB_SESSIONS)

D = Decimal


def d(s):
    return dt.date.fromisoformat(s)


def test_parse_mixed_dates(spark):
    cases = {
        "2024-3-5": d("2024-03-05"), "august 5, 2019": d("2019-08-05"), "1/5/2024": d("2024-01-05"),
        "3-JUL-2020": d("2020-07-03"), "Aug 25, 2019": None, "25/01/2024": None, "2023-02-30": None,
        "01/25/24": None, " 2024-03-05": None, "2024-03-05 10:22": None, "unknown": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_mixed_date("s").alias("v"))
    assert {r.s: r.v for r in df.collect()} == cases


def test_drop_test_accounts(spark):
    rows = [("Ann Lee", "latest@example.com"), (None, "ann@example.com"), ("Test User", None),
            ("Bo", "qa.TEST1@example.com"), ("contestant", "c@example.com"), (None, None)]
    df = spark.createDataFrame(rows, "customer_name string, email_addr string")
    kept = legacy.drop_test_accounts(df).collect()
    assert sorted((r.customer_name or "", r.email_addr or "") for r in kept) == [("", ""), ("", "ann@example.com")]


def test_title_case_and_strip(spark):
    cases = {"o'brien": "O'Brien", "MARY-JANE smith": "Mary-Jane Smith", "\tann  ": "Ann",
             "beëlle roström": "Beëlle Roström", "r2d2 unit": "R2D2 Unit"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", title_case_runs(strip_spaces("s")).alias("v")).collect()}
    assert got == cases


def _legacy(spark, rows):
    return spark.createDataFrame(rows, "email_clean string, signup_date date, name_clean string")


def test_keep_latest_null_date_wins(spark):
    df = _legacy(spark, [("a@x.com", d("2020-01-01"), "A"), ("a@x.com", None, "B"), ("a@x.com", d("2021-01-01"), "C")])
    rows = legacy.dedup_keep_latest(df).collect()
    assert len(rows) == 1 and rows[0].signup_date is None and rows[0].name_clean == "B"


def test_null_emails_collapse_or_keep(spark):
    df = _legacy(spark, [(None, d("2020-01-01"), "Guest 1"), (None, d("2020-02-01"), "Guest 1"),
                         ("b@x.com", d("2020-01-01"), "B")])
    assert legacy.dedup_keep_latest(df).count() == 2
    assert legacy.dedup_keep_latest(df, null_keys="keep").count() == 3
    flagged = legacy.flag_name_duplicates(df).collect()
    assert [(r.name_clean, r.rows) for r in flagged] == [("Guest 1", 2)]


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def test_impute_median_even_count(spark):
    df = _customers(spark, [(1, "a", None, d("2020-01-01"), None, "X", 20.0, "F"),
                            (2, "b", None, d("2020-01-01"), "C", "X", 31.0, None),
                            (3, "c", None, d("2020-01-01"), "C", "X", None, "M")])
    got = {r.customer_id: (r.age, r.age_was_missing) for r in cleaning.impute_median(df).collect()}
    assert got == {1: (20.0, False), 2: (31.0, False), 3: (25.5, True)}
    filled = {r.customer_id: (r.city, r.gender) for r in cleaning.fill_unknown(df).collect()}
    assert filled[1] == ("Unknown", "F") and filled[2] == ("C", "Unknown")


def test_impute_median_all_null(spark):
    df = _customers(spark, [(1, "a", None, d("2020-01-01"), None, "X", None, "F")])
    row = cleaning.impute_median(df).first()
    assert row.age is None and row.age_was_missing


def _items(spark, rows):
    return spark.createDataFrame([(a, b, c, q, D(p), D(x)) for a, b, c, q, p, x in rows], ORDER_ITEMS)


def test_dedup_keeps_smallest_id_and_returns(spark):
    items = _items(spark, [(7, 1, 5, 2, "10.00", "0.10"), (3, 1, 5, 2, "10.00", "0.10"), (9, 1, 5, -1, "10.00", "0.10"),
                           (11, 1, 5, -1, "10.00", "0.10")])
    assert sorted(r.order_item_id for r in cleaning.dedup_order_items(items).collect()) == [3, 9]
    lines = {r.order_item_id: (r.is_return, r.net_revenue) for r in cleaning.clean_order_items(items).collect()}
    assert lines == {3: (False, D("18.0000")), 9: (True, D("-9.0000"))}


def _products(spark, rows):
    return spark.createDataFrame([(i, n, c, s, D(p), None if k is None else D(k)) for i, n, c, s, p, k in rows],
                                 PRODUCTS)


def test_merge_sides(spark):
    products = _products(spark, [(1, "a", "X", "x", "5.00", "1.00"), (2, "b", "X", "x", "5.00", "1.00")])
    catalog = spark.createDataFrame([(2, "B", "X", 5.0, 1.0, 3), (9000, "Z", "Misc", 1.0, 0.5, 7)], SUPPLIER_CATALOG)
    got = {r.product_id: r.merge_side for r in integration.merge_product_catalog(products, catalog).collect()}
    assert got == {1: "left_only", 2: "both", 9000: "right_only"}
    mism = {r.product_id: r.side for r in integration.catalog_mismatches(products, catalog).collect()}
    assert mism == {1: "left_only", 9000: "right_only"}


def test_price_outlier_fences_exact(spark):
    # Prices 1..8 and 100: q1 = 3, q3 = 7, fences -3 and 13; a price on a fence is no outlier.
    rows = [(i, "p", "X", "x", f"{i}.00", None) for i in range(1, 9)] + [(9, "p", "X", "x", "100.00", None)]
    got = {r.product_id: r.price_outlier for r in cleaning.flag_price_outliers(_products(spark, rows)).collect()}
    assert [k for k, v in got.items() if v] == [9]
    rows = [(i, "p", "X", "x", f"{v}.00", None) for i, v in enumerate([1, 3, 3, 3, 3, 13, 13], start=1)]
    # q1 = 3, q3 = 8 -> upper fence 15.5; also lower fence -4.5.
    assert not any(r.price_outlier for r in cleaning.flag_price_outliers(_products(spark, rows)).collect())


def _orders(spark, rows):
    return spark.createDataFrame([(o, c, d(day), s, "paypal") for o, c, day, s in rows], SHOP_ORDERS)


def test_mom_revenue_limit_before_lag(spark):
    months = [dt.date(2022 + (k // 12), 1 + k % 12, 15) for k in range(25)]
    orders = spark.createDataFrame([(k, 1, m, "completed", "paypal") for k, m in enumerate(months)], SHOP_ORDERS)
    items = _items(spark, [(k, k, 1, 1, f"{k + 1}.00", "0.00") for k in range(25)])
    rows = sales.mom_revenue(orders, items).collect()
    assert len(rows) == 24 and rows[0].ym == "2022-02" and rows[0].prev_month_revenue is None
    assert rows[1].mom_change == D("1.00")


def test_quarterly_active_excludes_four_quarters(spark):
    orders = _orders(spark, [(1, 1, "2024-04-02", "completed"), (2, 1, "2024-07-02", None), (3, 1, "2024-10-02", "x"),
                             (4, 2, "2024-04-02", "completed"), (5, 2, "2024-07-02", None), (6, 2, "2024-10-02", "x"),
                             (7, 2, "2025-01-02", "x"), (8, 3, "2024-03-31", "x"), (9, 3, "2024-05-01", "x"),
                             (10, 3, "2024-08-01", "x")])
    assert [(r.customer_id, r.active_quarters) for r in sales.quarterly_active_customers(orders).collect()] == [(1, 3)]


def test_rank_with_gaps(spark):
    products = _products(spark, [(1, "a", "X", "x", "1.00", "1.00"), (2, "b", "X", "x", "1.00", "1.00"),
                                 (3, "c", "X", "x", "1.00", "1.00")])
    items = _items(spark, [(1, 1, 1, 1, "10.00", "0.00"), (2, 1, 2, 1, "10.00", "0.00"), (3, 1, 3, 1, "5.00", "0.00")])
    got = {r.product_id: r.rank_in_category for r in sales.product_rank_in_category(items, products).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_margin_discounts_cost_but_effective_margin_does_not(spark):
    products = _products(spark, [(1, "a", "X", "x", "100.00", "60.00")])
    items = _items(spark, [(1, 1, 1, 1, "100.00", "0.10")])
    orders = _orders(spark, [(1, 1, "2024-01-01", "completed")])
    customers = _customers(spark, [(1, "a", None, d("2020-01-01"), "C", "Norway", 30.0, "F")])
    margin = sales.country_category_margin(items, orders, customers, products).first()
    assert margin.gross_margin == D("36.00")
    eff = insights.effective_margin(items, products).first()
    assert eff.effective_margin_pct == pytest.approx(100 * (90 - 60) / 90)


def test_weekly_active_sunday_labels_and_empty_weeks(spark):
    rows = [(1, 5, dt.datetime(2023, 1, 1, 23, 0), "mobile", 1.0, 1), (2, 6, dt.datetime(2023, 1, 2), "mobile", 1.0, 1),
            (3, 5, dt.datetime(2023, 1, 22), None, None, 0), (4, None, dt.datetime(2023, 1, 22), None, None, 0),
            (3, 5, dt.datetime(2023, 1, 22), None, None, 0)]
    sessions = spark.createDataFrame(rows, WEB_SESSIONS)
    got = [(r.week_ending, r.active_customers) for r in timeseries.weekly_active_customers(sessions).orderBy("week_ending").collect()]
    assert got == [(d("2023-01-01"), 1), (d("2023-01-08"), 1), (d("2023-01-15"), 0), (d("2023-01-22"), 1)]


def _monthly(spark, values):
    return spark.createDataFrame([(dt.date(2023, 1 + k, 1), D(v)) for k, v in enumerate(values)],
                                 "month date, revenue decimal(38,4)")


def test_rolling_needs_full_frame(spark):
    rows = timeseries.rolling_revenue(_monthly(spark, [1, 2, 6])).orderBy("month").collect()
    assert [r.rolling_avg for r in rows] == [None, None, 3.0]


def test_peak_trough_earliest_on_ties(spark):
    got = {r.kind: r.month for r in timeseries.revenue_peak_trough(_monthly(spark, [5, 9, 9, 1, 1])).collect()}
    assert got == {"peak": d("2023-02-01"), "trough": d("2023-04-01")}


def test_trend_matches_polyfit_and_forecast_formula(spark):
    values = [3.0, 5.0, 4.0, 8.0, 9.0, 12.0, 11.0]
    fit = forecast.fit_trend(_monthly(spark, values)).first()
    slope, intercept = np.polyfit(np.arange(len(values)), values, 1)
    assert fit.slope == pytest.approx(slope) and fit.intercept == pytest.approx(intercept)
    x = np.arange(len(values))
    resid = np.array(values) - (intercept + slope * x)
    assert fit.r_squared == pytest.approx(1 - (resid ** 2).sum() / ((values - np.mean(values)) ** 2).sum())
    rows = forecast.revenue_forecast(_monthly(spark, values)).orderBy("month_index").collect()
    n, sxx = len(values), ((x - x.mean()) ** 2).sum()
    for row in rows:
        se = np.sqrt((resid ** 2).sum() / (n - 2) * (1 + 1 / n + (row.month_index - x.mean()) ** 2 / sxx))
        assert row.point_forecast == pytest.approx(intercept + slope * row.month_index)
        assert row.upper_95 - row.point_forecast == pytest.approx(1.96 * se)


def test_short_and_constant_series(spark):
    one = forecast.fit_trend(_monthly(spark, [5])).first()
    assert one.n_months == 1 and one.slope is None and one.r_squared is None
    flat = forecast.fit_trend(_monthly(spark, [5, 5, 5])).first()
    assert flat.r_squared == 1.0
    two = forecast.revenue_forecast(_monthly(spark, [1, 2])).collect()
    assert all(r.lower_95 is None and r.point_forecast is not None for r in two)


def test_quintile_scores_with_ties(spark):
    values = [1, 1, 1, 1, 1, 1, 2, 2, 3, 9]
    df = spark.createDataFrame([(k, 10, k, D(v)) for k, v in enumerate(values)],
                               "customer_id bigint, recency int, frequency bigint, monetary decimal(38,4)")
    scored = rfm.rfm_quintile_scores(df.withColumn("frequency", F.lit(values[0]).cast("bigint")))
    got = [r.m_score for r in scored.orderBy("customer_id").collect()]
    assert got == [3, 3, 3, 3, 3, 3, 4, 4, 5, 5]


def _lines(spark, rows):
    """(customer, product, quantity, month) rows as completed lines."""
    return spark.createDataFrame(
        [(k, k, c, p, q, D("1.00"), D("0.00"), q < 0, D(q), dt.date(2024, m, 1)) for k, (c, p, q, m) in enumerate(rows)],
        "order_item_id bigint, order_id bigint, customer_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(12,2), discount decimal(4,2), is_return boolean, net_revenue decimal(38,4), order_date date")


def test_demand_drops_single_month_products(spark):
    lines = _lines(spark, [(1, 1, 5, 1), (1, 1, 3, 2), (2, 2, 4, 3), (1, 1, -2, 2)])
    got = {r.product_id: (r.months, r.mean_monthly_demand) for r in inventory.demand_stats(lines).collect()}
    assert got == {1: (2, 4.0)}


def test_stockout_degenerate_and_certain(spark):
    stats = spark.createDataFrame([(1, 3, 10.0, 0.0), (2, 3, 100.0, 10.0), (3, 3, 5.0, 1.0)],
                                  "product_id bigint, months bigint, mean_monthly_demand double, std_monthly_demand double")
    catalog = spark.createDataFrame([(1, "a", "X", 1.0, 1.0, 10), (2, "b", "X", 1.0, 1.0, 10),
                                     (3, "c", "X", 1.0, 1.0, None)], SUPPLIER_CATALOG)
    got = {r.product_id: r.stockout_probability for r in inventory.stockout_risk(stats, catalog).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 0.0}


def test_stockout_close_to_exact_tail(spark):
    from math import erfc, sqrt
    stats = spark.createDataFrame([(k, 3, 50.0, 10.0) for k in range(1, 9)],
                                  "product_id bigint, months bigint, mean_monthly_demand double, std_monthly_demand double")
    stocks = {k: 30 + 5 * k for k in range(1, 9)}
    catalog = spark.createDataFrame([(k, "a", "X", 1.0, 1.0, s) for k, s in stocks.items()], SUPPLIER_CATALOG)
    for r in inventory.stockout_risk(stats, catalog).collect():
        exact = 0.5 * erfc((stocks[r.product_id] - 50.0) / (10.0 * sqrt(2)))
        assert abs(r.stockout_probability - exact) <= 4 * sqrt(exact * (1 - exact) / 5000) + 0.0001
        assert r.ci_95_lower <= r.stockout_probability <= r.ci_95_upper


def test_demographics_ties_and_share_of_women(spark):
    segments = spark.createDataFrame([(1, "Loyal", D("1")), (2, "Loyal", D("1"))],
                                     "customer_id bigint, segment string, monetary decimal(38,4)")
    customers = spark.createDataFrame([(1, 30.0, "Norway", "F"), (2, 40.0, "Austria", None)],
                                      "customer_id bigint, age double, country string, gender string")
    row = insights.segment_demographics(segments, customers).first()
    assert (row.avg_age, row.top_country, row.pct_female) == (35.0, "Austria", 0.5)


def test_correlation_of_constant_is_null(spark):
    ratings = spark.createDataFrame([(1, 4.0, 2), (2, 5.0, 2), (3, 3.0, 2)],
                                    "customer_id bigint, avg_rating double, frequency bigint")
    row = insights.rating_frequency_corr(ratings).first()
    assert row.n_customers == 3 and row.correlation is None


@pytest.mark.parametrize("buckets", [1024, 5])
def test_selected_quantiles_match_numpy(spark, buckets):
    from basketlens.functions.stats import selected_quantiles
    rng = np.random.default_rng(3)
    cents = np.concatenate([rng.integers(0, 10 ** 6, 5000), np.full(700, 4242), rng.integers(0, 50, 300)])
    df = spark.createDataFrame([(D(int(c)) / 100,) for c in cents], "m decimal(38,4)")
    probs = [0.2, 0.4, 0.6, 0.8, 0.25, 0.75]
    got = selected_quantiles(df, "m", probs, buckets)
    expected = np.percentile(cents / 100, [100 * p for p in probs])
    assert [round(float(g), 6) for g in got] == [round(float(e), 6) for e in expected]
    assert all(isinstance(g, Decimal) for g in got)
    assert selected_quantiles(df.where("m = 42.42"), "m", [0.5], buckets) == [D("42.42")]
    assert selected_quantiles(df.where("m < 0"), "m", [0.5], buckets) == [None]


def test_category_month_wide_is_a_presentation_of_the_grid(spark):
    long = spark.createDataFrame([("A", d("2024-01-01"), D("1.5")), ("A", d("2024-02-01"), D("0")),
                                  ("B", d("2024-01-01"), D("0")), ("B", d("2024-02-01"), D("2.25"))],
                                 "category string, month date, revenue decimal(38,4)")
    wide = timeseries.category_month_wide(long)
    assert wide.columns == ["category", "2024-01", "2024-02"]
    assert {r.category: (r["2024-01"], r["2024-02"]) for r in wide.collect()} == {
        "A": (D("1.5"), D("0")), "B": (D("0"), D("2.25"))}


def test_large_line_tables_get_partitions_by_their_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    rows = [(k, k // 3, k % 7, 1, D("2.00"), D("0.00")) for k in range(195)]
    items = spark.createDataFrame(rows + [(k + 1000, *rest) for k, *rest in rows], "order_item_id bigint, order_id bigint, "
                                  "product_id bigint, quantity int, unit_price decimal(12,2), discount decimal(4,2)")
    kept = cleaning.dedup_order_items(items)
    assert kept.rdd.getNumPartitions() == 39
    assert sorted(r.order_item_id for r in kept.collect()) == list(range(195))
