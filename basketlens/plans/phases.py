"""The batch run and its phases: clean, analyse, SQL batch and business summary.

Each phase writes its outputs as stage tables under an output folder,
replacing earlier versions, and returns a manifest (output, row_count).
Later phases start from the written tables rather than from raw inputs, so a
run stopped between phases restarts without redoing earlier work.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import __version__
from basketlens.operators import cleaning, forecast, insights, inventory, legacy, recommend, rfm, timeseries
from basketlens.operators.integration import clean_products
from basketlens.operators.sales import BUSINESS_QUERIES, business_sql
from basketlens.sources.schemas import CORE_TABLES, SCHEMAS
from basketlens.sources.stages import (cut_lineage, files_fingerprint, fingerprint, manifest, parquet_copy, read_csv,
                                       read_stage, recall, remember, storage_path, write_and_reload, write_csv, write_stage,
                                       written_or_reloaded)
from basketlens.sources.tables import ShopTables, table_path

log = logging.getLogger(__name__)

CLEAN_OUTPUTS = ("clean_customers", "clean_legacy_customers", "clean_products", "clean_order_items",
                 "clean_reviews_with_text", "clean_reviews_full", "category_month_revenue",
                 "weekly_active_customers")
ANALYSIS_OUTPUTS = ("rfm_segments", "product_similarity", "trend_coefficients", "revenue_forecast",
                    "stockout_risk_all", "stockout_risk_top5")
# Of the analysis, what is published as CSV besides all outputs of the cleaning phase.
CSV_ANALYSIS = ("rfm_segments", "stockout_risk_all", "stockout_risk_top5", "revenue_forecast")


def _count(spark: SparkSession, folder: str, name: str) -> int:
    return read_stage(spark, folder, name).count()


def input_state(tables: ShopTables, names: tuple[str, ...] = tuple(SCHEMAS)) -> str:
    """Changes with the files of the raw tables and with the version of this library."""
    return f"{__version__}-{files_fingerprint(tables.spark, [table_path(tables.root, name) for name in names])}"


def up_to_date(tables: ShopTables, out: str, phase: Callable[[], DataFrame]) -> str:
    """The folder ``out`` with the tables of a phase, which runs only if the raw tables have changed since it last did."""
    inputs = input_state(tables)
    if recall(tables.spark, out, "phase").get("inputs") != inputs:
        remember(tables.spark, out, "phase", {})
        phase()
        remember(tables.spark, out, "phase", {"inputs": inputs})
    return out


def clean_phase(tables: ShopTables, out: str) -> DataFrame:
    """Write the eight analysis-ready stage tables; each raw input is read once.

    Later outputs are built from tables already written. Customers and products,
    which need their medians or quartiles first, are copied once to the shared
    work folder and read from there.
    """
    spark = tables.spark
    written = []

    def put(name: str, df: DataFrame) -> DataFrame:
        reloaded = write_and_reload(df, out, name)
        written.append((name, _count(spark, out, name)))
        return reloaded

    put("clean_customers", cleaning.clean_customers(cut_lineage(tables.customers)))
    put("clean_legacy_customers", legacy.clean_legacy_customers(tables.legacy_customers))
    merged = put("clean_products", clean_products(cut_lineage(tables.products), tables.supplier_catalog))
    products = merged.where(F.col("merge_side") != "right_only").select("product_id", "category")
    lines = put("clean_order_items", cleaning.clean_order_items(tables.order_items))
    reviews = put("clean_reviews_full", tables.reviews)
    put("clean_reviews_with_text", cleaning.reviews_with_text(reviews))
    completed = lines.join(cleaning.completed_orders(tables.shop_orders)
                           .select("order_id", "customer_id", "order_date"), "order_id")
    put("category_month_revenue", timeseries.category_month_from_lines(completed, products))
    put("weekly_active_customers", timeseries.weekly_active_customers(tables.web_sessions))
    return manifest(spark, written)


def completed_lines_from_stage(spark: SparkSession, stage: str, shop_orders: DataFrame) -> DataFrame:
    """Cleaned lines of completed orders, from the ``clean_order_items`` stage table, with the columns that analyses use."""
    orders = cleaning.completed_orders(shop_orders).select("order_id", "customer_id", "order_date")
    return (read_stage(spark, stage, "clean_order_items").select("order_id", "product_id", "quantity", "net_revenue")
            .join(orders, "order_id"))


def analyze_phase(tables: ShopTables, stage: str, out: str, lines: DataFrame | None = None) -> DataFrame:
    """RFM segments, similarity, trend, forecast and stockout risk, restarted from the clean stage tables.

    Reads ``clean_order_items`` and ``clean_products`` from ``stage`` (never the
    raw lines) plus ``shop_orders``, and writes the lines of completed orders once
    for all results. ``lines`` may pass them if the caller has already done so.
    """
    spark = tables.spark
    if lines is None:
        lines = write_and_reload(completed_lines_from_stage(spark, stage, tables.shop_orders), out, "completed_lines")
    catalog_view = read_stage(spark, stage, "clean_products")
    products = catalog_view.where(F.col("merge_side") != "right_only").select("product_id", "name", "category")
    stock = catalog_view.where(F.col("merge_side") != "left_only").select(
        F.col("product_id").alias("SKU"), F.col("stock_units").alias("in_stock_units"))
    written = []

    def put(name: str, df: DataFrame) -> DataFrame:
        reloaded = write_and_reload(df, out, name)
        written.append((name, _count(spark, out, name)))
        return reloaded

    put("rfm_segments", rfm.rfm_segments(lines))
    put("product_similarity", recommend.product_similarity(parquet_copy(recommend.purchase_matrix(lines), "purchases")))
    monthly = cut_lineage(timeseries.monthly_revenue_from_lines(lines, products))
    put("trend_coefficients", forecast.fit_trend(monthly))
    put("revenue_forecast", forecast.revenue_forecast(monthly))
    risk = put("stockout_risk_all", inventory.stockout_risk(inventory.demand_stats(lines), stock))
    put("stockout_risk_top5", inventory.top_stockout_risk(risk, products))
    return manifest(spark, written)


def register_views(tables: ShopTables, names: tuple[str, ...] = CORE_TABLES) -> None:
    """Expose the raw tables to SQL under their own names (session temp views)."""
    for name in names:
        tables.read(name).createOrReplaceTempView(name)


def run_sql_batch(tables: ShopTables, out: str,
                  statements: list[tuple[str, str]] | None = None) -> DataFrame:
    """Run SQL statements in order, saving result k as ``answers/query_0k`` under ``out``; a failure is reported and skipped.

    The folder ``answers`` starts anew with the text of the statements, so
    results of an earlier run are gone and none can stand in for a failed
    statement. Plans are lazy, so errors surface at the write; each
    statement's write is guarded on its own. Returns one row per statement:
    query_number, ok and row_count (NULL when not ok).
    """
    spark = tables.spark
    register_views(tables)
    statements = statements if statements is not None else [(n, business_sql(n)) for n in BUSINESS_QUERIES]
    answers = f"{out.rstrip('/')}/answers"
    listed = [(k, label, text) for k, (label, text) in enumerate(statements, start=1)]
    (spark.createDataFrame(listed, "query_number int, label string, statement string").coalesce(1)
     .write.mode("overwrite").json(answers))
    results = []
    for number, label, text in listed:
        name = f"query_{number:02d}"
        try:
            write_stage(spark.sql(text), answers, name)
            results.append((number, True, _count(spark, answers, name)))
        except Exception as err:  # report and carry on with the next statement
            log.warning("statement %d (%s) failed: %s", number, label, err)
            _drop_unfinished(spark, answers, name)
            results.append((number, False, None))
    return spark.createDataFrame(results, "query_number int, ok boolean, row_count bigint")


def _drop_unfinished(spark: SparkSession, answers: str, name: str) -> None:
    """Remove what a failed write of this run has left; ``answers`` was empty when the run began."""
    where, storage = storage_path(spark, f"{answers}/{name}")
    storage.delete(where, True)


def split_statements(script: str) -> list[str]:
    """Statements of a SQL script: semicolons end them, except inside quotes and comments."""
    quoted = r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`"
    comment = r"--[^\n]*|/\*.*?\*/"
    pieces = re.findall(rf"(?:{quoted}|{comment}|[^;])+", script, re.DOTALL)
    return [piece.strip() for piece in pieces if re.sub(comment, "", piece, flags=re.DOTALL).strip()]


def run_sql_file(tables: ShopTables, path: str, out: str) -> DataFrame:
    """Run the statements of a script file as ``run_sql_batch`` does; a missing file gives no rows."""
    try:
        script = "\n".join(row[0] for row in tables.spark.read.text(path, wholetext=True).collect())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("no script at %s", path)
        script = ""
    return run_sql_batch(tables, out, [(path, text) for text in split_statements(script)])


def _as_list(df: DataFrame) -> F.Column:
    """A small result table as one array of structs, sorted by its columns (a scalar subquery)."""
    return df.select(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in df.columns])))).scalar()


def business_summary(tables: ShopTables, lines: DataFrame, segments: DataFrame, all_lines: DataFrame | None = None,
                     risk: DataFrame | None = None) -> DataFrame:
    """The eight business answers as one row of nested columns.

    Every answer is a small aggregated table (segments, months, categories,
    top-k lists), turned into an array by a scalar subquery; no fact rows
    reach the driver. ``all_lines`` (cleaned lines of every order) and ``risk``
    may pass tables that the caller has already written.
    """
    spark = tables.spark
    products = tables.products
    all_lines = cleaning.clean_order_items(tables.order_items) if all_lines is None else all_lines
    monthly = cut_lineage(timeseries.monthly_revenue_from_lines(lines, products))
    customers = cleaning.clean_customers(tables.customers)
    ratings = insights.customer_ratings(tables.reviews, segments)
    if risk is None:
        risk = inventory.stockout_risk(inventory.demand_stats(lines), tables.supplier_catalog)
    corr = insights.rating_frequency_corr(ratings)
    overstated = insights.overstatement_of_lines(all_lines, tables.shop_orders)
    doc = spark.range(1).select(
        F.struct(
            _as_list(insights.segment_revenue(segments)).alias("revenue"),
            _as_list(insights.segment_demographics(segments, customers)).alias("demographics"),
        ).alias("q1_segments"),
        F.struct(
            _as_list(timeseries.rolling_revenue(monthly)).alias("rolling"),
            _as_list(timeseries.revenue_peak_trough(monthly)).alias("peak_trough"),
            _as_list(timeseries.seasonal_average(monthly)).alias("seasonal"),
        ).alias("q2_seasonality"),
        _as_list(insights.margin_of_lines(all_lines, products)).alias("q3_margin"),
        F.struct(
            corr.select(F.struct("*")).scalar().alias("correlation"),
            _as_list(insights.rating_by_repeat(ratings)).alias("by_repeat"),
            _as_list(insights.rating_box_stats(ratings)).alias("box"),
        ).alias("q4_ratings"),
        _as_list(insights.device_country_conversion(tables.web_sessions, tables.customers,
                                                    tables.shop_orders)).alias("q5_conversion"),
        F.struct(
            _as_list(forecast.fitted_trend(monthly)).alias("fitted"),
            _as_list(forecast.revenue_forecast(monthly)).alias("forecast"),
        ).alias("q6_forecast"),
        _as_list(inventory.top_stockout_risk(risk, products)).alias("q7_stockout_risk"),
        overstated.select(F.struct("*")).scalar().alias("q8_data_quality"),
    )
    return doc


def write_business_summary(tables: ShopTables, lines: DataFrame, segments: DataFrame, out: str,
                           **written: DataFrame) -> DataFrame:
    """Write the summary document as JSON (one nested record) and return it as read back, types included."""
    path = f"{out.rstrip('/')}/business_summary"
    document = business_summary(tables, lines, segments, **written)
    document.coalesce(1).write.mode("overwrite").json(path)
    return tables.spark.read.schema(document.schema).json(path)


def retail_batch_run(tables: ShopTables, out: str) -> DataFrame:
    """The whole run: clean, analyse, SQL batch, business summary; one manifest row per output.

    The cleaned lines of completed orders are written once as a scratch stage
    table and shared by the analysis phase and the summary.
    """
    spark = tables.spark
    stage, analysis = f"{out}/stage", f"{out}/analysis"
    cleaned = clean_phase(tables, stage).collect()
    lines = write_and_reload(completed_lines_from_stage(spark, stage, tables.shop_orders),
                             f"{out}/scratch", "completed_lines")
    analysed = analyze_phase(tables, stage, analysis, lines).collect()
    batch = run_sql_batch(tables, out).collect()
    segments = read_stage(spark, analysis, "rfm_segments")
    write_business_summary(tables, lines, segments, out, all_lines=read_stage(spark, stage, "clean_order_items"),
                           risk=read_stage(spark, analysis, "stockout_risk_all"))
    rows = [(r["output"], r["row_count"]) for r in cleaned + analysed]
    rows += [(f"query_{r['query_number']:02d}", r["row_count"]) for r in batch if r["ok"]]
    rows.append(("business_summary", 1))
    return manifest(spark, rows)


def stage_roundtrip(tables: ShopTables, out: str) -> DataFrame:
    """Save two stage tables, reload them and confirm that rows and types are those written.

    A table that an earlier run wrote from the same input files is reloaded
    instead of computed. ``same`` compares the schema and an order-free
    fingerprint of the reloaded rows with what was noted at the write.
    """
    spark = tables.spark
    inputs = input_state(tables, ("shop_orders", "order_items"))

    def similarity() -> DataFrame:
        lines = completed_lines_from_stage(spark, out, tables.shop_orders)
        return recommend.product_similarity(parquet_copy(recommend.purchase_matrix(lines), "purchases"))

    staged = {"clean_order_items": lambda: cleaning.clean_order_items(tables.order_items), "product_similarity": similarity}
    rows = []
    for name, build in staged.items():
        note = written_or_reloaded(spark, out, name, inputs, build)
        back = read_stage(spark, out, name)
        found = fingerprint(back).first()
        types = [(f["name"], f["type"]) for f in json.loads(note["schema"])["fields"]]
        same = types == [(f["name"], f["type"]) for f in json.loads(back.schema.json())["fields"]]
        rows.append((name, found["rows"], same and [str(value) for value in found] == note["rows"]))
    return spark.createDataFrame(rows, "stage string, row_count bigint, same boolean")


def export_csv_outputs(tables: ShopTables, stage: str, analysis: str, out: str) -> DataFrame:
    """Publish the results of the cleaning and analysis phases as CSV, and read every file back to check it.

    ``stage`` and ``analysis`` hold the tables that the two phases wrote. The
    revenue by category and month has a column per month, as spreadsheet users expect.
    One row per output: its name, the records read back, and whether they equal those written.
    """
    spark = tables.spark
    rows = []
    for name in CLEAN_OUTPUTS + CSV_ANALYSIS:
        table = read_stage(spark, stage if name in CLEAN_OUTPUTS else analysis, name)
        if name == "category_month_revenue":
            table = timeseries.category_month_wide(table)
        back = read_csv(spark, write_csv(table, f"{out.rstrip('/')}/{name}.csv"), table.schema)
        written, found = fingerprint(table).first(), fingerprint(back).first()
        rows.append((name, found["rows"], written == found))
    return spark.createDataFrame(rows, "output string, row_count bigint, same boolean")
