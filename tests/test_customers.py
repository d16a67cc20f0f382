"""The customer master and possible matches against joins by hand, and the repurchase scores against what followed."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from basketlens.operators import customers, legacy, rfm, timeseries
from basketlens.plans import jobs
from basketlens.sources.stages import cut_lineage
from basketlens.sources.tables import ShopTables
from tests.support import data_root

AS_OF = "2024-09-30"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_master_joins_both_sources_by_email(spark, scale):
    root = data_root(scale)
    legacy = {r.email_clean: r for r in jobs.clean_legacy_customers(spark, root).collect() if r.email_clean}
    expected, known = [], set()
    for r in ShopTables(spark, root).customers.collect():
        email = (r.email or "").strip().lower() or None
        known.add(email)
        match = legacy.get(email)
        expected.append((r.customer_id, email, r.name, r.city, r.signup_date, match and match.segment,
                         "both" if match else "shop_only"))
    expected += [(None, email, r.name_clean, r.city, r.signup_date, r.segment, "legacy_only")
                 for email, r in legacy.items() if email not in known]
    found = jobs.customer_master(spark, root).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_customer_master_with_shared_and_missing_emails(spark):
    day = datetime.date(2024, 1, 2)
    shop = spark.createDataFrame([(1, "A", " X@y.z ", day, "P"), (2, "B", "x@Y.z", day, None), (3, "C", None, day, "Q"),
                                  (4, "D", "  ", day, "Q")],
                                 "customer_id bigint, name string, email string, signup_date date, city string")
    legacy = spark.createDataFrame([("ann x", "x@y.z", "2020-01-01", "R", "Premium"), ("bo", "", "2020-01-01", "R", "Budget"),
                                    ("cy", None, None, None, None), ("di o'neil", "NEW@y.z", "01/31/2021", None, None)],
                                   "customer_name string, email_addr string, signup_dt string, home_city string, marketing_segment string")
    found = customers.customer_master(shop, legacy).collect()
    assert {tuple(r) for r in found} == {
        (1, "x@y.z", "A", "P", day, "Premium", "both"), (2, "x@y.z", "B", None, day, "Premium", "both"),
        (3, None, "C", "Q", day, None, "shop_only"), (4, None, "D", "Q", day, None, "shop_only"),
        (None, "new@y.z", "Di O'Neil", None, datetime.date(2021, 1, 31), None, "legacy_only")}
    assert customers.customer_master(shop.where("false"), legacy.where("false")).count() == 0


def test_repurchase_scores_foretell_the_next_quarter(spark):
    t = ShopTables(spark, data_root("sf0.01"))
    scores = jobs.repurchase_scores(spark, t.root)
    past = t.shop_orders.where(F.col("order_date") <= F.lit(AS_OF).cast("date"))
    metrics = rfm.rfm_metrics(timeseries.completed_lines(t.order_items, past))
    assert {r.customer_id for r in scores.collect()} == {r.customer_id for r in metrics.collect()}
    assert scores.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
    quality = customers.repurchase_quality(scores, t.shop_orders, AS_OF).first()
    plain = customers.repurchase_quality(metrics.select("customer_id", F.col("frequency").cast("double").alias("probability")),
                                         t.shop_orders, AS_OF).first()
    assert quality.customers >= 1000 and quality.auc >= plain.auc - 0.02
    assert abs(quality.mean_probability - quality.share_ordered) <= 0.1


def test_later_orders_change_no_repurchase_score(spark):
    t = ShopTables(spark, data_root("sf0.001"))
    past = t.shop_orders.where(F.col("order_date") <= F.lit(AS_OF).cast("date"))
    lines = t.order_items.join(past, "order_id", "left_semi")
    known, blind = ({r.customer_id: r.probability for r in customers.repurchase_scores(*tables, AS_OF).collect()}
                    for tables in ((t.order_items, t.shop_orders), (lines, past)))
    assert known.keys() == blind.keys() and all(abs(known[c] - blind[c]) < 1e-6 for c in known)
    nothing = customers.repurchase_scores(t.order_items, past, "2021-01-01")
    assert nothing.count() == 0 and customers.repurchase_quality(nothing, past, AS_OF).first().auc is None


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def matches_by_hand(spark, legacy_table, customer_table):
    shop = legacy.normalize_identity(customer_table).collect()
    known = {r.email_clean for r in shop if r.email_clean}
    people = {(r.name_clean, r.email_clean, r.signup_date) for r in legacy.prepare_legacy(legacy_table).collect()
              if r.email_clean not in known and None not in (r.name_clean, r.signup_date)}
    return sorted((repr((*p, r.customer_id, r.name, edits(p[0], r.name_clean))) for p in people for r in shop
                   if r.name_clean is not None and r.signup_date == p[2] and edits(p[0], r.name_clean) <= 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_possible_matches_equal_a_comparison_of_all_pairs(spark, scale):
    t = ShopTables(spark, data_root(scale))
    found = jobs.possible_customer_matches(spark, t.root).collect()
    assert sorted(repr(tuple(r)) for r in found) == matches_by_hand(spark, t.legacy_customers, t.customers)


def test_possible_matches_of_short_and_similar_names(spark):
    draw, day = random.Random(5), datetime.date(2024, 1, 2)
    names = ["".join(draw.choice("abé\U0001f600 ") for _ in range(draw.randrange(9))) for _ in range(120)]
    shop = spark.createDataFrame([(i, name, "s@y.z" if i == 3 else None, day) for i, name in enumerate(names[:60])],
                                 "customer_id bigint, name string, email string, signup_date date")
    people = spark.createDataFrame([(name, "S@Y.Z " if i == 7 else None, "2024-01-02", None, None)
                                    for i, name in enumerate([*names[60:], None, "ab"])],
                                   "customer_name string, email_addr string, signup_dt string, home_city string, marketing_segment string")
    expected = matches_by_hand(spark, people, shop)
    found = customers.possible_customer_matches(people, shop).collect()
    assert expected and sorted(repr(tuple(r)) for r in found) == expected
    assert customers.possible_customer_matches(people.where("false"), shop).count() == 0


def test_name_parts_of_possible_matches_are_never_gathered_in_one_place(spark, capsys):
    t = ShopTables(spark, data_root("sf0.001"))
    customers.possible_customer_matches(t.legacy_customers, t.customers).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repurchase_scores_work_after_rows_were_observed(spark):
    from pyspark.sql import Observation

    seen = Observation("rows seen before")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    dates = [(c, f"{year}-{month:02d}-15") for c in range(1, 9) for year in (2022, 2023, 2024) for month in range(1, 10)
             if c % 2 or (year, month) == (2022, 3)]
    orders = spark.createDataFrame([(k, c, d, "completed") for k, (c, d) in enumerate(dates)],
                                   "order_id bigint, customer_id bigint, order_date string, status string")
    lines = orders.selectExpr("order_id AS order_item_id", "order_id", "1L AS product_id", "1 AS quantity",
                              "CAST(5 AS DECIMAL(12,2)) AS unit_price", "CAST(0 AS DECIMAL(4,2)) AS discount")
    scores = customers.repurchase_scores(lines, orders.withColumn("order_date", F.col("order_date").cast("date")), "2024-09-30")
    found = dict(cut_lineage(scores).collect())
    assert len(found) == 8 and found[1] > found[2]
