"""Customers as people to address: one list from both sources, and their chance to order again."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import EXACT, exact_sum
from basketlens.operators.cleaning import clean_order_items, completed_orders
from basketlens.operators.legacy import clean_legacy_customers, normalize_identity, prepare_legacy
from basketlens.session import shared_work_dir
from basketlens.sources.stages import cut_lineage

# Orders are foretold for so many days.
QUARTER_DAYS = 92
# Days between the dates that the model learns from and the date to score: each quarter of the year before.
# The one a year ago saw the same season.
LESSONS = (92, 183, 274, 366)
RECENT_DAYS = (31, 92, 183, 366)
# Names of people who may be the same differ by at most so many edits.
NAME_EDITS = 2


def customer_master(customers: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per shop customer, with the segment of the legacy person of the same email, and one per other such person.

    Emails match without regard to case and padding; missing and empty ones
    match nothing, and legacy rows without one are left out. Shop customers
    who share an email all stay. ``side`` says where a person is known:
    ``both``, ``shop_only`` or ``legacy_only``.
    """
    filled = F.when(F.col("email_clean") != "", F.col("email_clean"))
    shop = normalize_identity(customers).select("customer_id", filled.alias("email_clean"), "name", "city", "signup_date")
    people = cut_lineage(clean_legacy_customers(legacy).where(filled.isNotNull())
                         .select("email_clean", "name_clean", "city", "signup_date", "segment"))
    # An outer join would need all customers with one email, or with none, in one task; a left join can be split.
    known = people.select("email_clean", "segment", F.lit(True).alias("in_legacy"))
    listed = (shop.join(known, "email_clean", "left")
              .select("customer_id", "email_clean", "name", "city", "signup_date", "segment",
                      F.when(F.col("in_legacy"), "both").otherwise("shop_only").alias("side")))
    others = (people.join(shop.select("email_clean"), "email_clean", "left_anti")
              .select(F.lit(None).cast("bigint").alias("customer_id"), "email_clean", F.col("name_clean").alias("name"), "city",
                      "signup_date", "segment", F.lit("legacy_only").alias("side")))
    return listed.unionByName(others)


def purchase_history(orders: DataFrame, days: Column) -> DataFrame:
    """What each customer's orders looked like on each of the given days, and whether a completed order followed.

    ``orders`` has completed orders with ``revenue``, NULL where an order has no
    lines. A customer is there on the days by which they had bought something.
    """
    before = F.col("order_date") <= F.col("day")
    bought = before & F.col("revenue").isNotNull()
    age = F.datediff("day", "order_date")
    recent = [F.count_if(bought & (age < span)).cast("double").alias(f"orders_{span}") for span in RECENT_DAYS]
    seen = (orders.withColumn("day", F.explode(days)).where(age >= -QUARTER_DAYS).groupBy("customer_id", "day")
            .agg(F.count_if(bought).cast("double").alias("orders"), *recent,
                 F.min(F.when(bought, age)).cast("double").alias("since_last"),
                 F.max(F.when(bought, age)).cast("double").alias("since_first"),
                 F.coalesce(F.sum(F.when(bought, F.col("revenue"))), F.lit(0)).cast("double").alias("spent"),
                 F.max((~before).cast("double")).alias("ordered_again")))
    return seen.where(F.col("orders") > 0)


def repurchase_scores(order_items: DataFrame, shop_orders: DataFrame, as_of: str) -> DataFrame:
    """Each customer's chance to place a completed order in the quarter after ``as_of``: ``customer_id, probability``.

    A logistic regression learns from the same customers at earlier dates,
    whose following quarter had ended by ``as_of``. Later orders are dropped
    first, so they can't change a score. Everybody has the same chance, 0 or 1, if
    all or none ordered again on those dates, and 0.5 if there is nothing to learn from.
    """
    day = F.lit(as_of).cast("date")
    orders = completed_orders(shop_orders).where(F.col("order_date") <= day).select("order_id", "customer_id", "order_date")
    revenues = clean_order_items(order_items).groupBy("order_id").agg(F.sum("net_revenue").alias("revenue"))
    days = F.array(day, *[F.date_sub(day, back) for back in LESSONS])
    history = cut_lineage(purchase_history(orders.join(revenues, "order_id", "left"), days))
    counts = [F.log1p(c).alias(c) for c in ("orders", *[f"orders_{span}" for span in RECENT_DAYS], "since_last", "since_first")]
    rate = (F.col("orders") / (F.col("since_first") + F.lit(QUARTER_DAYS))).alias("rate")
    features = history.select("customer_id", "day", "ordered_again", *counts, rate,
                              F.log1p(F.greatest("spent", F.lit(0.0))).alias("spent"))
    names = [c for c in features.columns if c not in ("customer_id", "day", "ordered_again")]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(features)
    lessons, now = table.where(F.col("day") < day), table.where(F.col("day") == day)
    share = lessons.agg(F.avg("ordered_again")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"))
    model = LogisticRegression(labelCol="ordered_again", regParam=1e-4, maxIter=25).fit(lessons)
    # A saved model comes back without its training summary, which holds on to the session and can't go to tasks.
    path = f"{shared_work_dir(history.sparkSession)}/basketlens/repurchase-model-{uuid.uuid4().hex}"
    model.save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"))


def repurchase_quality(scores: DataFrame, shop_orders: DataFrame, as_of: str) -> DataFrame:
    """How well scores foretold the quarter after ``as_of``, in one row.

    ``auc`` is the area under the ROC curve, NULL unless some customers
    ordered and some didn't; ``mean_probability`` should be near ``share_ordered``.
    """
    day = F.lit(as_of).cast("date")
    later = (completed_orders(shop_orders).where((F.col("order_date") > day) & (F.col("order_date") <= F.date_add(day, QUARTER_DAYS)))
             .select("customer_id", F.lit(1.0).alias("ordered")).distinct())
    judged = scores.join(later, "customer_id", "left").select("probability", F.coalesce("ordered", F.lit(0.0)).alias("ordered"))
    found = judged.agg(F.count(F.lit(1)).alias("customers"), F.avg("ordered").alias("share_ordered"),
                       F.avg("probability").alias("mean_probability"))
    share = found.first()["share_ordered"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="ordered")
    auc = None if share in (None, 0.0, 1.0) else evaluator.evaluate(judged)
    return found.withColumn("auc", F.lit(auc).cast("double"))


def _most_frequent(value: str, count: str) -> Column:
    """Of a group's values with a positive count the one with the highest; ties go to the first in code-point order."""
    counted = F.col(value).isNotNull() & (F.col(count) > 0)
    return F.min(F.when(counted, F.struct((-F.col(count)).alias("n"), F.col(value).alias("value"))))["value"]


def _purchases(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    # Reduced per product, then per category, before the next join or grouping.
    per_product = (lines.join(orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id", "product_id")
                   .agg(F.sum("net_revenue").alias("revenue"),
                        F.sum(F.greatest("quantity", F.lit(0))).alias("bought"),
                        F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("returned")))
    return (per_product.join(products.select("product_id", "category"), "product_id", "left")
            .groupBy("customer_id", "category").agg(*[F.sum(c).alias(c) for c in ("revenue", "bought", "returned")])
            .groupBy("customer_id").agg(exact_sum("revenue").alias("net_revenue"), F.sum("returned").alias("units_returned"),
                                        _most_frequent("category", "bought").alias("top_category")))


def customer_profile(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame, products: DataFrame,
                     reviews: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """One row per customer with completed orders, returns, reviews and visits.

    Each source is summed up per customer on its own before the join, so
    reviews or visits never multiply order figures. Who has nothing of a
    kind gets 0 for counts and sums, and NULL for dates, means and favourites.
    """
    orders = completed_orders(shop_orders)
    ordered = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date"))
    reviewed = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    visited = (web_sessions.where(F.col("customer_id").isNotNull())
               .select("session_id", "customer_id", "session_date", "device").distinct()
               .groupBy("customer_id", "device").agg(F.count(F.lit(1)).alias("n"), F.max("session_date").alias("last"))
               .groupBy("customer_id").agg(F.sum("n").alias("visits"), F.max("last").alias("last_visit"),
                                           _most_frequent("device", "n").alias("top_device")))
    found = customers.select("customer_id")
    for part in (ordered, _purchases(clean_order_items(order_items), orders, products), reviewed, visited):
        found = found.join(part, "customer_id", "left")
    none = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "units_returned", "reviews", "visits")}
    none["net_revenue"] = F.coalesce("net_revenue", F.lit(0)).cast(EXACT).alias("net_revenue")
    return found.select(*[none.get(c, F.col(c)) for c in (
        "customer_id", "orders", "last_order_date", "net_revenue", "units_returned", "top_category", "reviews", "avg_rating",
        "visits", "last_visit", "top_device")])


def _name_parts(name: str, length: Column, shifts: range) -> Column:
    """Pieces that a name shares with any name of ``length`` characters that is at most ``NAME_EDITS`` edits away.

    A name is cut into one part more than there can be edits, so one part of it
    stays whole in the other name and moves by no more places than there
    are edits. ``shifts`` are the places to look at.
    """
    parts = []
    for k in range(NAME_EDITS + 1):
        begin, end = (F.floor(length * i / (NAME_EDITS + 1)).cast("int") for i in (k, k + 1))
        parts += [F.when((begin + shift >= 0) & (end + shift <= F.length(name)),
                         F.struct(length.alias("length"), F.lit(k).alias("part"),
                                  F.substring(name, begin + shift + 1, end - begin).alias("piece"))) for shift in shifts]
    return F.array_distinct(F.array_compact(F.array(*parts)))


def possible_customer_matches(legacy: DataFrame, customers: DataFrame) -> DataFrame:
    """Legacy people with an email unknown to the shop, and customers of the same signup date and nearly the same name.

    One row per person and customer whose names, without regard to case and
    padding, are at most ``NAME_EDITS`` edits apart. Only people who share
    a date and a part of the name meet, which loses no match. The joins are
    merge joins: each person has dozens of name parts, which Spark doesn't
    foresee when it picks a side to gather in one place and send to all tasks.
    """
    shop = normalize_identity(customers)
    known = shop.where(F.col("email_clean") != "").select("email_clean")
    people = (prepare_legacy(legacy).join(known.hint("merge"), "email_clean", "left_anti").select("name_clean", "email_clean", "signup_date")
              .where(F.col("name_clean").isNotNull() & F.col("signup_date").isNotNull()).distinct())
    size = F.length("name_clean")
    wanted = (people.withColumn("other", F.explode(F.sequence(F.greatest(size - NAME_EDITS, F.lit(0)), size + NAME_EDITS)))
              .withColumn("key", F.explode(_name_parts("name_clean", F.col("other"), range(-NAME_EDITS, NAME_EDITS + 1))))
              .drop("other"))
    offered = shop.select("customer_id", F.col("name").alias("shop_name"), F.col("name_clean").alias("shop_clean"), "signup_date",
                          F.explode(_name_parts("name_clean", size, range(1))).alias("key"))
    return (wanted.hint("merge").join(offered, ["signup_date", "key"])
            .withColumn("edits", F.levenshtein("name_clean", "shop_clean", NAME_EDITS)).where(F.col("edits") >= 0)
            .select("name_clean", "email_clean", "signup_date", "customer_id", "shop_name", "edits").distinct())


# Reference SQL (DuckDB dialect) for the tests.

CUSTOMER_PROFILE_SQL = """
WITH done AS (SELECT * FROM shop_orders WHERE status = 'completed'),
lines AS (
  SELECT o.customer_id, l.quantity, l.quantity * l.unit_price * (1 - l.discount) AS revenue, p.category
  FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items) l
  JOIN done o USING (order_id) LEFT JOIN products p USING (product_id)),
favourite AS (
  SELECT customer_id, category, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY SUM(quantity) DESC, category) AS place
  FROM lines WHERE quantity > 0 AND category IS NOT NULL GROUP BY customer_id, category),
sessions AS (SELECT DISTINCT session_id, customer_id, session_date, device FROM web_sessions),
devices AS (
  SELECT customer_id, device, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, device) AS place
  FROM sessions WHERE device IS NOT NULL GROUP BY customer_id, device)
SELECT c.customer_id,
       (SELECT COUNT(*) FROM done o WHERE o.customer_id = c.customer_id) AS orders,
       (SELECT MAX(order_date) FROM done o WHERE o.customer_id = c.customer_id) AS last_order_date,
       CAST(COALESCE((SELECT SUM(revenue) FROM lines l WHERE l.customer_id = c.customer_id), 0) AS DECIMAL(38,4)) AS net_revenue,
       CAST(COALESCE((SELECT -SUM(quantity) FROM lines l WHERE l.customer_id = c.customer_id AND quantity < 0), 0) AS BIGINT)
         AS units_returned,
       (SELECT category FROM favourite f WHERE f.customer_id = c.customer_id AND place = 1) AS top_category,
       (SELECT COUNT(*) FROM reviews r WHERE r.customer_id = c.customer_id) AS reviews,
       (SELECT AVG(rating) FROM reviews r WHERE r.customer_id = c.customer_id) AS avg_rating,
       (SELECT COUNT(*) FROM sessions s WHERE s.customer_id = c.customer_id) AS visits,
       (SELECT MAX(session_date) FROM sessions s WHERE s.customer_id = c.customer_id) AS last_visit,
       (SELECT device FROM devices d WHERE d.customer_id = c.customer_id AND place = 1) AS top_device
FROM customers c
"""
