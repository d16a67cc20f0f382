"""Customers' requests to be forgotten, carried out in every table that holds their data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.legacy import normalize_identity
from basketlens.sources.stages import write_and_reload
from basketlens.sources.tables import ShopTables

# What the rows of requested customers lose in tables whose figures must stay right.
BLANKED = {"shop_orders": ("customer_id",), "reviews": ("customer_id", "review_text"), "web_sessions": ("customer_id",)}


def _without_people(legacy: DataFrame, emails: DataFrame) -> DataFrame:
    keyed = normalize_identity(legacy, name="customer_name", email="email_addr")
    return keyed.join(emails, "email_clean", "left_anti").select(*legacy.columns)


def _blanked(rows: DataFrame, requests: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    marked = rows.join(requests.withColumn("requested", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("requested").isNull(), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in rows.columns])


def erase_customers(t: ShopTables, requests: DataFrame, out: str) -> DataFrame:
    """Save copies of five tables under ``out`` without the customers whose ``customer_id`` is in ``requests``.

    Their rows leave ``customers``, and legacy rows with the email of one of
    them leave too, whatever its case and padding. Orders, reviews and visits
    stay, so that sales, ratings and visit counts don't change, but no longer
    say whose they are; reviews lose their text. Returns what happened to each
    table. Raises if a copy still names a requested customer.
    """
    spark = t.spark
    requests = requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    emails = (normalize_identity(t.customers.join(requests, "customer_id", "left_semi"))
              .where(F.col("email_clean") != "").select("email_clean"))
    copies = {
        "customers": t.customers.join(requests, "customer_id", "left_anti").select(*t.customers.columns),
        "legacy_customers": _without_people(t.legacy_customers, emails),
        **{name: _blanked(t.read(name), requests, columns) for name, columns in BLANKED.items()},
    }
    report = []
    for name, copy in copies.items():
        before, after, blanked = t.read(name), write_and_reload(copy, out, name), 0
        if "customer_id" in before.columns:
            if not after.join(requests, "customer_id", "left_semi").isEmpty():
                raise RuntimeError(f"the copy of {name} still names customers who asked to be forgotten")
            unnamed = F.count_if(F.col("customer_id").isNull())
            blanked = after.agg(unnamed).first()[0] - before.agg(unnamed).first()[0]
        left = after.count()
        report.append((name, before.count() - left, blanked, left))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_blanked bigint, rows_left bigint")
