"""The sales table stored by month, of which late orders rewrite only their own months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import month_start
from basketlens.functions.money import exact_sum
from basketlens.sources.stages import read_stage, recall, remember, stage_path, write_and_reload

TABLE, PENDING = "sales", "months-to-replace"


def _write_months(rows: DataFrame, folder: str, mode: str) -> None:
    """Write rows into their months' folders; ``dynamic`` replaces these months only, ``static`` the whole table.

    Tasks get rows of few months each, and a large month is shared by several tasks.
    """
    (rows.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("month").parquet(stage_path(folder, TABLE)))


def create_months(sales: DataFrame, folder: str) -> None:
    """Store sales rows by calendar month of ``order_date``, in place of an earlier table."""
    remember(sales.sparkSession, folder, PENDING, {})
    _write_months(sales.withColumn("month", month_start("order_date")), folder, "static")


def _replace_pending(spark: SparkSession, folder: str) -> None:
    if recall(spark, folder, PENDING).get("ready"):
        _write_months(read_stage(spark, folder, PENDING), folder, "dynamic")
        remember(spark, folder, PENDING, {})


def restate_months(sales: DataFrame, folder: str) -> DataFrame:
    """Add the rows of late orders and rewrite the months they belong to; returns these months.

    An order comes with all its lines and keeps its date, so one that is
    there already is replaced, and a repeated delivery changes nothing. The new
    months are written beside the table before any old one is touched; a run that
    stops while replacing them is completed by the next.
    """
    spark = sales.sparkSession
    _replace_pending(spark, folder)
    late = write_and_reload(sales.withColumn("month", month_start("order_date")), folder, "late-orders")
    months = late.select("month").distinct()
    stored = read_stage(spark, folder, TABLE)
    kept = stored.join(F.broadcast(months), "month", "left_semi").join(late.select("order_id"), "order_id", "left_anti")
    write_and_reload(kept.unionByName(late), folder, PENDING)
    remember(spark, folder, PENDING, {"ready": True})
    _replace_pending(spark, folder)
    return months


def monthly_sales(spark: SparkSession, folder: str, restated: DataFrame) -> DataFrame:
    """Lines and net revenue of each stored month, and whether it is one of the ``restated`` ones."""
    months = read_stage(spark, folder, TABLE).groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("net_revenue").alias("net_revenue"))
    return (months.join(restated.withColumn("restated", F.lit(True)), "month", "left")
            .select("month", "lines", "net_revenue", F.coalesce("restated", F.lit(False)).alias("restated")))
