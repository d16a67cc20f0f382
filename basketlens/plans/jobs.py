"""Jobs: read the raw tables under a folder and run one report or phase.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet file per
table (``customers.parquet``, ``order_items.parquet``, ...), and returns a
DataFrame. Jobs that write (phases, stage tables, streams) put their output
under the session's shared work folder (``spark.checkpoint.dir``), in a
folder named after the job and the input, replaced on every run.
"""

from __future__ import annotations

import hashlib
import inspect
import logging

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import (audit, behaviour, cleaning, customers, demand, forecast, insights, integration, inventory,
                                  legacy, recommend, references, rfm, sales, sales_cube as cube, timeseries)
from basketlens.plans import erasure, phases, sales_months
from basketlens.session import shared_work_dir
from basketlens.sources import tables as sources
from basketlens.sources.schemas import ORDER_ITEMS, WEB_SESSIONS
from basketlens.sources.stages import cut_lineage, parquet_copy
from basketlens.sources.tables import ShopTables
from basketlens.streaming import feeds

log = logging.getLogger(__name__)

DEFAULT_RECOMMEND_CUSTOMER = 100000


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of ``job`` for the input under ``root``, below the shared work folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_work_dir(spark)}/basketlens/{job}-{digest}"


def _t(spark: SparkSession, root: str) -> ShopTables:
    return ShopTables(spark, root)


def _completed_lines(t: ShopTables) -> DataFrame:
    return timeseries.completed_lines(t.order_items, t.shop_orders)


# Sources ---------------------------------------------------------------------------------

def ingest_core_tables(spark, root):
    return sources.ingest_core_tables(spark, root)


def read_legacy_export(spark, root):
    return sources.read_legacy_export(spark, sources.table_path(root, "legacy_customers"))


# Cleaning ---------------------------------------------------------------------------------

def impute_median(spark, root):
    return cleaning.impute_median(_t(spark, root).customers).select("customer_id", "age", "age_was_missing")


def approx_median_age_imputation(spark, root):
    return cleaning.approx_median_impute(_t(spark, root).customers).select("customer_id", "age", "age_was_missing")


def fill_unknown(spark, root):
    return cleaning.fill_unknown(_t(spark, root).customers).select("customer_id", "city", "gender")


def clean_customers(spark, root):
    return cleaning.clean_customers(_t(spark, root).customers)


def reviews_with_text(spark, root):
    return cleaning.reviews_with_text(_t(spark, root).reviews)


def flag_price_outliers(spark, root):
    return cleaning.flag_price_outliers(_t(spark, root).products).select("product_id", "unit_price", "price_outlier")


def approx_price_outliers(spark, root):
    return cleaning.approx_price_outliers(_t(spark, root).products)


def dedup_order_items(spark, root):
    return cleaning.dedup_order_items(_t(spark, root).order_items)


def line_measures(spark, root):
    return cleaning.line_measures(_t(spark, root).order_items).select(
        "order_item_id", "quantity", "is_return", "net_revenue")


def clean_order_items(spark, root):
    return cleaning.clean_order_items(_t(spark, root).order_items)


def completed_orders(spark, root):
    return cleaning.completed_orders(_t(spark, root).shop_orders)


def cleaning_audit(spark, root):
    t = _t(spark, root)
    return audit.cleaning_audit(t.customers, t.products, t.shop_orders, t.order_items, t.reviews,
                                t.legacy_customers, t.supplier_catalog)


def broken_references(spark, root):
    t = _t(spark, root)
    return references.broken_references({name: t.read(name) for name in sources.CORE_TABLES})


# Legacy export ------------------------------------------------------------------------------

def parse_mixed_dates(spark, root):
    return legacy.parse_mixed_dates(_t(spark, root).legacy_customers)


def unparsed_dates(spark, root):
    return legacy.unparsed_dates(_t(spark, root).legacy_customers)


def normalize_headers(spark, root):
    return legacy.normalize_headers(_t(spark, root).legacy_customers)


def drop_blank_rows(spark, root):
    return legacy.drop_blank_rows(_t(spark, root).legacy_customers)


def drop_test_accounts(spark, root):
    return legacy.drop_test_accounts(_t(spark, root).legacy_customers)


def normalize_identity(spark, root):
    renamed = legacy.normalize_headers(_t(spark, root).legacy_customers)
    return legacy.normalize_identity(renamed).select("name", "email", "name_clean", "email_clean")


def dedup_keep_latest(spark, root):
    prepared = legacy.prepare_legacy(_t(spark, root).legacy_customers)
    return legacy.dedup_keep_latest(prepared.select("email_clean", "signup_date", "name_clean"))


def flag_name_duplicates(spark, root):
    return legacy.flag_name_duplicates(legacy.prepare_legacy(_t(spark, root).legacy_customers))


def clean_legacy_customers(spark, root):
    return legacy.clean_legacy_customers(_t(spark, root).legacy_customers)


# Integration --------------------------------------------------------------------------------

def sales_fact(spark, root):
    t = _t(spark, root)
    return integration.sales_fact(t.order_items, t.shop_orders, t.products)


def merge_product_catalog(spark, root):
    t = _t(spark, root)
    return integration.merge_product_catalog(t.products, t.supplier_catalog)


def clean_products(spark, root):
    t = _t(spark, root)
    return integration.clean_products(t.products, t.supplier_catalog)


def catalog_mismatches(spark, root):
    t = _t(spark, root)
    return integration.catalog_mismatches(t.products, t.supplier_catalog)


# Business SQL queries --------------------------------------------------------------------------

def category_revenue(spark, root):
    t = _t(spark, root)
    return sales.category_revenue(t.order_items, t.products)


def top_customers(spark, root):
    t = _t(spark, root)
    return sales.top_customers(t.customers, t.shop_orders, t.order_items)


def mom_revenue(spark, root):
    t = _t(spark, root)
    return sales.mom_revenue(t.shop_orders, t.order_items)


def return_rate(spark, root):
    t = _t(spark, root)
    return sales.return_rate(t.order_items, t.products)


def quarterly_active_customers(spark, root):
    return sales.quarterly_active_customers(_t(spark, root).shop_orders)


def top_rated_products(spark, root):
    t = _t(spark, root)
    return sales.top_rated_products(t.reviews, t.products)


def purchaser_device_engagement(spark, root):
    t = _t(spark, root)
    return sales.purchaser_device_engagement(t.web_sessions, t.shop_orders)


def product_rank_in_category(spark, root):
    t = _t(spark, root)
    return sales.product_rank_in_category(t.order_items, t.products)


def payment_mix(spark, root):
    t = _t(spark, root)
    return sales.payment_mix(t.shop_orders, t.customers)


def country_category_margin(spark, root):
    t = _t(spark, root)
    return sales.country_category_margin(t.order_items, t.shop_orders, t.customers, t.products)


def sales_cube(spark, root):
    t = _t(spark, root)
    return cube.sales_cube(_completed_lines(t), t.customers, t.products)


# Time series and forecast --------------------------------------------------------------------

def _category_month(t: ShopTables) -> DataFrame:
    return timeseries.category_month_revenue(t.order_items, t.shop_orders, t.products)


def _monthly(t: ShopTables) -> DataFrame:
    # One row per month, used by the fit and its subqueries: materialise it once.
    return cut_lineage(timeseries.monthly_revenue_from_lines(_completed_lines(t), t.products))


def category_month_revenue(spark, root):
    return _category_month(_t(spark, root))


def category_month_wide(spark, root):
    return timeseries.category_month_wide(cut_lineage(_category_month(_t(spark, root))))


def monthly_revenue(spark, root):
    return _monthly(_t(spark, root))


def weekly_active_customers(spark, root):
    return timeseries.weekly_active_customers(_t(spark, root).web_sessions)


def approx_weekly_active_customers(spark, root):
    return timeseries.weekly_active_customers(_t(spark, root).web_sessions, approximate=True)


def rolling_revenue(spark, root):
    return timeseries.rolling_revenue(_monthly(_t(spark, root)))


def revenue_peak_trough(spark, root):
    return timeseries.revenue_peak_trough(_monthly(_t(spark, root)))


def seasonal_average(spark, root):
    return timeseries.seasonal_average(_monthly(_t(spark, root)))


def fit_trend(spark, root):
    return forecast.fit_trend(_monthly(_t(spark, root)))


def fitted_trend(spark, root):
    return forecast.fitted_trend(_monthly(_t(spark, root)))


def revenue_forecast(spark, root):
    return forecast.revenue_forecast(_monthly(_t(spark, root)))


def category_trend_fits(spark, root):
    return forecast.category_trend_fits(_category_month(_t(spark, root)))


# RFM ------------------------------------------------------------------------------------------

def rfm_metrics(spark, root):
    return rfm.rfm_metrics(_completed_lines(_t(spark, root)))


def rfm_quintile_scores(spark, root):
    scored = rfm.rfm_quintile_scores(rfm.rfm_metrics(_completed_lines(_t(spark, root))))
    return scored.select("customer_id", "r_score", "f_score", "m_score")


def rfm_segments(spark, root):
    return rfm.rfm_segments(_completed_lines(_t(spark, root)))


def segment_counts(spark, root):
    return rfm.segment_counts(rfm_segments(spark, root))


def segment_migration(spark, root):
    return rfm.segment_migration(_completed_lines(_t(spark, root)))


# Customer behaviour ------------------------------------------------------------------------------

def basket_pairs(spark, root):
    t = _t(spark, root)
    return behaviour.basket_pairs(t.order_items, t.shop_orders)


def cohort_retention(spark, root):
    return behaviour.cohort_retention(_t(spark, root).shop_orders)


def order_visit_attribution(spark, root):
    t = _t(spark, root)
    return behaviour.order_visit_attribution(t.shop_orders, t.order_items, t.web_sessions)


def review_words(spark, root):
    return behaviour.review_words(_t(spark, root).reviews)


def customer_master(spark, root):
    t = _t(spark, root)
    return customers.customer_master(t.customers, t.legacy_customers)


def customer_profile(spark, root):
    t = _t(spark, root)
    return customers.customer_profile(t.customers, t.shop_orders, t.order_items, t.products, t.reviews, t.web_sessions)


def possible_customer_matches(spark, root):
    t = _t(spark, root)
    return customers.possible_customer_matches(t.legacy_customers, t.customers)


def repurchase_scores(spark, root, as_of: str = "2024-09-30"):
    """Chance of another order in the quarter after ``as_of``; logs how well it foretold the orders since known."""
    t = _t(spark, root)
    scores = cut_lineage(customers.repurchase_scores(t.order_items, t.shop_orders, as_of))
    log.info("quality of the repurchase scores: %s", customers.repurchase_quality(scores, t.shop_orders, as_of).first())
    return scores


# Recommendations ---------------------------------------------------------------------------------

def purchase_matrix(spark, root):
    return recommend.purchase_matrix(_completed_lines(_t(spark, root)))


def product_similarity(spark, root):
    return recommend.product_similarity(parquet_copy(purchase_matrix(spark, root), "purchases"))


def recommend_products(spark, root, customer_id: int = DEFAULT_RECOMMEND_CUSTOMER):
    return recommend.recommend_products(cut_lineage(purchase_matrix(spark, root)), customer_id)


def recommend_batch(spark, root):
    matrix = cut_lineage(purchase_matrix(spark, root))
    return recommend.recommend(matrix, recommend.product_similarity(matrix))


def recommendation_backtest(spark, root):
    """Hits of last quarter's recommendations per customer; logs the share of customers with one."""
    found = cut_lineage(recommend.backtest(parquet_copy(_completed_lines(_t(spark, root)), "completed-lines")))
    log.info("customers who bought a recommended product: %s", recommend.hit_share(found))
    return found


# Inventory ---------------------------------------------------------------------------------------

def demand_stats(spark, root):
    return inventory.demand_stats(_completed_lines(_t(spark, root)))


def reorder_points(spark, root):
    return inventory.reorder_points(demand_stats(spark, root))


def product_demand_forecast(spark, root, as_of: str = "2024-09-30"):
    """Units per product in the three months after ``as_of``; logs how near they came to the sales since known."""
    t = _t(spark, root)
    found = cut_lineage(demand.demand_forecast(t.order_items, t.shop_orders, as_of))
    log.info("quality of the demand forecast: %s",
             demand.forecast_quality(found, t.order_items, t.shop_orders, as_of).first())
    return found


def stockout_risk(spark, root):
    return inventory.stockout_risk(demand_stats(spark, root), _t(spark, root).supplier_catalog)


def top_stockout_risk(spark, root):
    t = _t(spark, root)
    return inventory.top_stockout_risk(stockout_risk(spark, root), t.products)


def top_demand_stockout(spark, root):
    return inventory.top_demand_stockout(demand_stats(spark, root), _t(spark, root).supplier_catalog)


# Business insights --------------------------------------------------------------------------------

def segment_revenue(spark, root):
    return insights.segment_revenue(rfm_segments(spark, root))


def segment_demographics(spark, root):
    return insights.segment_demographics(rfm_segments(spark, root), clean_customers(spark, root))


def effective_margin(spark, root):
    t = _t(spark, root)
    return insights.effective_margin(t.order_items, t.products)


def _ratings(spark, root):
    return insights.customer_ratings(_t(spark, root).reviews, rfm_metrics(spark, root))


def rating_frequency_corr(spark, root):
    return insights.rating_frequency_corr(_ratings(spark, root))


def rating_by_repeat(spark, root):
    return insights.rating_by_repeat(_ratings(spark, root))


def rating_box_stats(spark, root):
    return insights.rating_box_stats(_ratings(spark, root))


def device_country_conversion(spark, root):
    t = _t(spark, root)
    return insights.device_country_conversion(t.web_sessions, t.customers, t.shop_orders)


def revenue_overstatement(spark, root):
    t = _t(spark, root)
    return insights.revenue_overstatement(t.order_items, t.shop_orders)


def order_status_mix(spark, root):
    return insights.order_status_mix(_t(spark, root).shop_orders)


# Phases and the batch run ----------------------------------------------------------------------------

def clean_phase(spark, root):
    return phases.clean_phase(_t(spark, root), job_dir(spark, "clean_phase", root))


def _cleaned(spark, root) -> str:
    """Folder of the cleaning phase's tables, written anew if the raw tables have changed since."""
    t, out = _t(spark, root), job_dir(spark, "cleaned", root)
    return phases.up_to_date(t, out, lambda: phases.clean_phase(t, out))


def analyze_phase(spark, root):
    """Analysis restarted from the stage tables of the cleaning phase run on the same input."""
    return phases.analyze_phase(_t(spark, root), _cleaned(spark, root), job_dir(spark, "analyze_phase", root))


def export_csv_outputs(spark, root):
    """Publish the results of both phases as CSV files; the phases only run if the raw tables have changed."""
    t, stage, analysis = _t(spark, root), _cleaned(spark, root), job_dir(spark, "analysed", root)
    phases.up_to_date(t, analysis, lambda: phases.analyze_phase(t, stage, analysis))
    return phases.export_csv_outputs(t, stage, analysis, job_dir(spark, "export_csv_outputs", root))


def erase_customers(spark, root, requests: DataFrame):
    """Save copies of the tables that hold customers' data, without those whose ``customer_id`` is in ``requests``."""
    return erasure.erase_customers(_t(spark, root), requests, job_dir(spark, "erase_customers", root))


def restate_sales_months(spark, root, deliveries: list[DataFrame]):
    """Store the sales of the first delivery of orders by month, then add the later ones to the months they belong to."""
    t, out = _t(spark, root), job_dir(spark, "restate_sales_months", root)
    first, *later = [integration.sales_fact(t.order_items.join(orders.select("order_id"), "order_id", "left_semi"), orders,
                                            t.products) for orders in deliveries]
    sales_months.create_months(first, out)
    restated = spark.createDataFrame([], "month date")
    for rows in later:
        restated = restated.union(cut_lineage(sales_months.restate_months(rows, out)))
    return sales_months.monthly_sales(spark, out, restated.distinct())


def run_sql_batch(spark, root):
    return phases.run_sql_batch(_t(spark, root), job_dir(spark, "run_sql_batch", root))


def run_sql_file(spark, root, path: str):
    """Run the statements of the script at ``path``."""
    return phases.run_sql_file(_t(spark, root), path, job_dir(spark, "run_sql_file", root))


def business_summary_document(spark, root):
    t = _t(spark, root)
    lines = _completed_lines(t)
    return phases.write_business_summary(t, lines, rfm.rfm_segments(lines),
                                         job_dir(spark, "business_summary_document", root))


def retail_batch_run(spark, root):
    return phases.retail_batch_run(_t(spark, root), job_dir(spark, "retail_batch_run", root))


def stage_roundtrip(spark, root):
    return phases.stage_roundtrip(_t(spark, root), job_dir(spark, "stage_roundtrip", root))


# Streams -----------------------------------------------------------------------------------------------

def _stream_paths(spark, job: str, root: str) -> tuple[str, str]:
    """Target and checkpoint of a stream job; a change to the stream code starts a fresh checkpoint.

    Restarting with the same code resumes from the saved progress and state; saved state of
    different code could be incompatible, so the folder also depends on the module's source.
    """
    code = hashlib.sha1(inspect.getsource(feeds).encode()).hexdigest()[:8]
    base = f"{job_dir(spark, job, root)}-{code}"
    return f"{base}/table", f"{base}/checkpoint"


def streaming_weekly_active_customers(spark, root):
    target, checkpoint = _stream_paths(spark, "streaming_weekly_active_customers", root)
    feed = feeds.read_table_feed(spark, root, "web_sessions", WEB_SESSIONS)
    feeds.run_complete(feeds.weekly_active_customers_stream(feed), target, checkpoint)
    return spark.read.parquet(target)


def streaming_category_month_revenue(spark, root):
    t = _t(spark, root)
    target, checkpoint = _stream_paths(spark, "streaming_category_month_revenue", root)
    feed = feeds.read_table_feed(spark, root, "order_items", ORDER_ITEMS)
    feeds.run_complete(feeds.category_month_revenue_stream(feed, t.shop_orders, t.products), target, checkpoint)
    return spark.read.parquet(target)


def streaming_session_engagement(spark, root):
    target, checkpoint = _stream_paths(spark, "streaming_session_engagement", root)
    feed = feeds.read_table_feed(spark, root, "web_sessions", WEB_SESSIONS)
    feeds.run_complete(feeds.session_engagement_stream(feed), target, checkpoint)
    return spark.read.parquet(target)


def incremental_order_lines_ingest(spark, root):
    target, checkpoint = _stream_paths(spark, "incremental_order_lines_ingest", root)
    feed = feeds.read_table_feed(spark, root, "order_items", ORDER_ITEMS)
    feeds.ingest_exactly_once(feed, target, checkpoint)
    return spark.read.schema(ORDER_ITEMS).parquet(target)

