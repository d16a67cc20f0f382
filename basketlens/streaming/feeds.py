"""Incremental versions of the weekly, monthly and engagement reports, and exactly-once ingest.

Every job reads Parquet files as a stream (up to a number of bytes per
micro-batch, in arrival order), keeps its progress and state in a
checkpoint folder, and writes to a target table. A stopped job restarted with
the same checkpoint resumes where it stopped: nothing is lost or counted twice.

Duplicates are removed with streaming ``dropDuplicates`` on each feed's
identity (session id, line content, or week and customer). Because late rows
must never be dropped, no watermark bounds that state, so it is kept in
RocksDB on the executors' disks (``STATE_STORE_CONF``) and not in memory.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.functions.dates import month_start, week_ending
from basketlens.functions.money import EXACT, net_revenue
from basketlens.operators.cleaning import LINE_CONTENT, completed_orders
from basketlens.operators.timeseries import CATEGORY_MONTH_CELLS_CTE, WEEKLY_PAIRS_CTE

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def read_feed(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
              bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only names matching ``pattern``).

    A micro-batch takes files up to ``bytes_per_batch`` in all, one at least.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def read_table_feed(spark: SparkSession, root: str, table: str, schema: StructType,
                    bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A stream of one table below ``root``, stored as a single file or as a folder of part files."""
    return read_feed(spark, f"{root}/{table}.parquet*", schema, bytes_per_batch=bytes_per_batch)


def _replace_table(target: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        # Complete mode hands over the whole result, so replacing the table is idempotent
        # when a micro-batch is re-run after a failure.
        batch.write.mode("overwrite").parquet(target)
    return write


@contextmanager
def _state_store_settings(spark: SparkSession):
    """Streams started inside keep their state as ``STATE_STORE_CONF`` says; the session's own settings come back after."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE_CONF}
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_complete(result: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Run an aggregating stream in complete mode, replacing ``target`` with the result of each batch.

    With ``available_now`` the query processes everything present and stops
    (a scheduled incremental run); otherwise it keeps running and the caller
    owns the returned query handle.
    """
    writer = (result.writeStream.outputMode("complete").foreachBatch(_replace_table(target))
              .option("checkpointLocation", checkpoint))
    with _state_store_settings(result.sparkSession):
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def weekly_active_customers_stream(sessions: DataFrame) -> DataFrame:
    """Distinct identified customers per week from a session stream; repeats and late rows included."""
    pairs = (sessions.where(F.col("customer_id").isNotNull())
             .select(week_ending("session_date").alias("week_ending"), "customer_id")
             .dropDuplicates(["week_ending", "customer_id"]))
    return pairs.groupBy("week_ending").agg(F.count(F.lit(1)).alias("active_customers"))


def category_month_revenue_stream(lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Category by month revenue of completed orders from a stream of order lines.

    Lines are joined to the static completed orders and categorised products
    first; the filter depends only on the line's order and product, so
    deduplicating afterwards gives the same result with smaller state.
    """
    orders = completed_orders(shop_orders).select("order_id", month_start("order_date").alias("month"))
    cats = products.select("product_id", "category").where(F.col("category").isNotNull())
    kept = (lines.join(orders, "order_id").join(cats, "product_id")
            .dropDuplicates(list(LINE_CONTENT)))
    return (kept.groupBy("category", "month")
            .agg(F.sum(net_revenue()).cast(EXACT).alias("revenue")))


def session_engagement_stream(sessions: DataFrame) -> DataFrame:
    """Per-device session counts and mean engagement from a session stream, repeated sessions once."""
    unique = sessions.dropDuplicates(["session_id"])
    return unique.groupBy("device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg("pages_viewed").cast("double").alias("avg_pages_viewed"))


def ingest_exactly_once(feed: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet table exactly once.

    The file sink commits each micro-batch in its own log, and the checkpoint
    records which input files were read, so a restart neither loses nor
    repeats rows.
    """
    writer = (feed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# Reference SQL (DuckDB dialect) for the tests: the final state of each stream after the whole feed.
STREAMING_WEEKLY_ACTIVE_CUSTOMERS_SQL = ("WITH" + WEEKLY_PAIRS_CTE
                                        + " SELECT week_ending, active_customers FROM counts WHERE active_customers > 0")

STREAMING_CATEGORY_MONTH_REVENUE_SQL = "WITH" + CATEGORY_MONTH_CELLS_CTE + " SELECT * FROM cells"

STREAMING_SESSION_ENGAGEMENT_SQL = """
SELECT device, COUNT(*) AS sessions, AVG(duration_minutes) AS avg_duration_minutes,
       AVG(CAST(pages_viewed AS DOUBLE)) AS avg_pages_viewed
FROM (SELECT * FROM web_sessions QUALIFY ROW_NUMBER() OVER (PARTITION BY session_id) = 1)
GROUP BY device
"""

INCREMENTAL_ORDER_LINES_INGEST_SQL = "SELECT * FROM order_items"
