"""Streams over split feeds with restarts, the batch phases, and the shape of the physical plans."""

import datetime
import os
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning, timeseries
from basketlens.plans import jobs, phases
from basketlens.sources import stages
from basketlens.sources.schemas import ORDER_ITEMS, WEB_SESSIONS
from basketlens.sources.tables import ShopTables
from basketlens.streaming import feeds
from tests.support import compare_rows, data_root


def _split(src: str, parts: int):
    """Cut one table into ``parts`` slices in arrival order, as a feed would deliver them."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    return [table.slice(k * step, step) for k in range(parts)]


def _land(slices, folder: str, prefix: str, start: int = 0) -> None:
    for k, piece in enumerate(slices, start=start):
        pq.write_table(piece, os.path.join(folder, f"{prefix}-{k:03d}.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def test_weekly_stream_equals_batch_over_batches_and_restart(spark, work_dir):
    root = data_root("sf0.01")
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    pieces = _split(f"{root}/web_sessions.parquet", 6)
    target, checkpoint = os.path.join(work_dir, "weekly"), os.path.join(work_dir, "ck")
    settings = {key: spark.conf.get(key, None) for key in feeds.STATE_STORE_CONF}
    for start, batch in ((0, pieces[:2]), (2, pieces[2:])):  # the job stops after two files, then restarts
        _land(batch, landing, "web_sessions", start)
        feed = feeds.read_feed(spark, landing, WEB_SESSIONS, "web_sessions-*.parquet", bytes_per_batch=1)
        feeds.run_complete(feeds.weekly_active_customers_stream(feed), target, checkpoint)
    assert {key: spark.conf.get(key, None) for key in feeds.STATE_STORE_CONF} == settings
    assert any(name.endswith(".zip") for _, _, names in os.walk(os.path.join(checkpoint, "state")) for name in names)  # RocksDB
    streamed = spark.read.parquet(target)
    batch = timeseries.weekly_active_customers(spark.read.parquet(f"{root}/web_sessions.parquet"))
    expected = batch.where(F.col("active_customers") > 0)
    assert not compare_rows(*_rows(streamed), *_rows(expected))


def test_category_month_stream_counts_resent_lines_once(spark, work_dir):
    root = data_root("sf0.01")
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    _land(_split(f"{root}/order_items.parquet", 4), landing, "order_items")
    t = ShopTables(spark, root)
    feed = feeds.read_feed(spark, landing, ORDER_ITEMS, "order_items-*.parquet", bytes_per_batch=1)
    target, checkpoint = os.path.join(work_dir, "cm"), os.path.join(work_dir, "ck")
    feeds.run_complete(feeds.category_month_revenue_stream(feed, t.shop_orders, t.products), target, checkpoint)
    batch = timeseries.category_month_cells(timeseries.completed_lines(t.order_items, t.shop_orders), t.products)
    assert not compare_rows(*_rows(spark.read.parquet(target)), *_rows(batch))


def test_ingest_is_exactly_once_across_restarts(spark, work_dir):
    root = data_root("sf0.001")
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    pieces = _split(f"{root}/order_items.parquet", 3)
    target, checkpoint = os.path.join(work_dir, "lines"), os.path.join(work_dir, "ck")
    for k, piece in enumerate(pieces):  # one file lands, the job runs and stops, the next file lands
        _land([piece], landing, "order_items", k)
        feeds.ingest_exactly_once(feeds.read_feed(spark, landing, ORDER_ITEMS, "order_items-*.parquet", bytes_per_batch=1),
                                  target, checkpoint)
    feeds.ingest_exactly_once(feeds.read_feed(spark, landing, ORDER_ITEMS, "order_items-*.parquet", bytes_per_batch=1), target, checkpoint)
    landed = spark.read.schema(ORDER_ITEMS).parquet(target)
    source = spark.read.parquet(f"{root}/order_items.parquet")
    assert landed.count() == source.count()
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_sql_batch_reports_failure_and_continues(spark, work_dir):
    t = ShopTables(spark, data_root("sf0.001"))
    statements = [("ok", "SELECT COUNT(*) AS n FROM customers"), ("bad", "SELECT no_such_column FROM customers"),
                  ("ok2", "SELECT * FROM products")]
    rows = phases.run_sql_batch(t, work_dir, statements).orderBy("query_number").collect()
    assert [(r.query_number, r.ok) for r in rows] == [(1, True), (2, False), (3, True)]
    assert rows[1].row_count is None and rows[2].row_count == t.products.count()
    assert not os.path.exists(os.path.join(work_dir, "answers", "query_02"))


def test_sql_answers_replace_those_of_earlier_runs(spark, work_dir):
    t = ShopTables(spark, data_root("sf0.001"))
    for statements in (["SELECT 1 AS x", "SELECT 2 AS x", "SELECT 3 AS x"],
                       ["SELECT 4 AS x", "SELECT raise_error(name) AS x FROM customers"]):
        rows = phases.run_sql_batch(t, work_dir, [("made up", text) for text in statements]).collect()
    assert [tuple(r) for r in rows] == [(1, True, 1), (2, False, None)]
    answers = os.path.join(work_dir, "answers")
    assert [name for name in sorted(os.listdir(answers)) if name.startswith("query_")] == ["query_01"]
    assert spark.read.parquet(os.path.join(answers, "query_01")).first()["x"] == 4


def test_script_is_split_at_semicolons_outside_quotes_and_comments(spark, work_dir):
    script = "SELECT 'a;b' AS x; -- one; two\nSELECT 1 /* ; */ AS y;\n ;SELECT \";\" AS z; -- the end;\n"
    assert [s.splitlines()[-1] for s in phases.split_statements(script)] == [
        "SELECT 'a;b' AS x", "SELECT 1 /* ; */ AS y", 'SELECT ";" AS z']
    t = ShopTables(spark, data_root("sf0.001"))
    assert phases.run_sql_file(t, os.path.join(work_dir, "missing.sql"), work_dir).count() == 0
    with open(os.path.join(work_dir, "script.sql"), "w") as file:
        file.write(script)
    rows = phases.run_sql_file(t, os.path.join(work_dir, "script.sql"), work_dir).collect()
    assert [tuple(r) for r in rows] == [(1, True, 1), (2, True, 1), (3, True, 1)]


def test_batch_run_manifest_and_rerun(spark):
    root = data_root("sf0.001")
    first = {r.output: r.row_count for r in jobs.retail_batch_run(spark, root).collect()}
    assert len(first) == 25 and first["business_summary"] == 1
    assert first["clean_order_items"] == jobs.clean_order_items(spark, root).count()
    assert first["query_01"] == jobs.category_revenue(spark, root).count()
    second = {r.output: r.row_count for r in jobs.retail_batch_run(spark, root).collect()}
    assert first == second


def test_stage_roundtrip_keeps_types(spark):
    first, again = (jobs.stage_roundtrip(spark, data_root("sf0.001")).collect() for _ in range(2))
    assert {r.stage for r in first} == {"clean_order_items", "product_similarity"} and all(r.same for r in first)
    assert first == again


def test_stages_are_reloaded_until_their_input_changes(spark, work_dir):
    source, built = os.path.join(work_dir, "source"), []

    def stage():
        def build():
            built.append(1)
            return spark.read.parquet(source).withColumn("x", F.lit(None).cast("decimal(9,2)"))
        return stages.written_or_reloaded(spark, work_dir, "made", stages.files_fingerprint(spark, [source]), build)

    spark.range(5).write.parquet(source)
    note = stage()
    assert stage() == note and len(built) == 1
    back = stages.read_stage(spark, work_dir, "made")
    assert [str(value) for value in stages.fingerprint(back).first()] == note["rows"] and back.schema.json() == note["schema"]
    spark.range(3).write.mode("append").parquet(source)
    assert stage() != note and len(built) == 2 and stages.read_stage(spark, work_dir, "made").count() == 8
    stages.remember(spark, work_dir, "made", {})  # as a run leaves it that stops while writing
    stage()
    assert len(built) == 3


def test_analysis_notices_changed_raw_tables(spark, work_dir):
    root = os.path.join(work_dir, "shop")
    shutil.copytree(data_root("sf0.001"), root)
    os.chmod(root, 0o755)
    counts = [{r.output: r.row_count for r in jobs.analyze_phase(spark, root).collect()}]
    lines = pq.read_table(f"{root}/order_items.parquet")
    os.chmod(f"{root}/order_items.parquet", 0o644)
    pq.write_table(lines.slice(0, 40), f"{root}/order_items.parquet")
    counts.append({r.output: r.row_count for r in jobs.analyze_phase(spark, root).collect()})
    assert counts[1]["rfm_segments"] < counts[0]["rfm_segments"]


def test_csv_files_keep_every_value(spark, work_dir):
    # Texts made up to be hard to store.
    texts = ["", None, " padded ", "a,b", 'say "hi"', "back\\slash\\", "two\nlines", "cr\rlf\r\n", "é😀", '""', "null", "\t", "#x", ","]
    rows = [(text, other, Decimal("1.10"), 0.1 + 0.2, datetime.date(2024, 2, 29), True) for text in texts for other in texts[:3]] * 2
    df = spark.createDataFrame(rows, "a string, b string, c decimal(9,2), d double, e date, f boolean").repartition(3)
    back = stages.read_csv(spark, stages.write_csv(df, os.path.join(work_dir, "hard.csv")), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert stages.fingerprint(back).first() == stages.fingerprint(df).first()
    marks = [stages.fingerprint(spark.createDataFrame([row], "a string, b string")).first()
             for row in ((None, "x"), ("x", None), ("", "x"), (None, None))]
    assert len(set(marks)) == 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_csv_files_hold_all_results(spark, scale):
    root = data_root(scale)
    rows = {r.output: r for r in jobs.export_csv_outputs(spark, root).collect()}
    assert len(rows) == 12 and all(r.same for r in rows.values())
    for name, job in (("clean_reviews_with_text", jobs.reviews_with_text), ("rfm_segments", jobs.rfm_segments),
                      ("category_month_revenue", jobs.category_month_wide), ("stockout_risk_all", jobs.stockout_risk)):
        assert rows[name].row_count == job(spark, root).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.category_month_revenue, jobs.product_similarity, jobs.recommend_batch,
                                 jobs.stockout_risk, jobs.rfm_segments, jobs.weekly_active_customers])
def test_plans_have_no_python_or_cartesian_steps(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_filters_and_columns_reach_the_scan(spark):
    t = ShopTables(spark, data_root("sf0.001"))
    plan = _plan(cleaning.completed_orders(t.shop_orders).select("order_id"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan


def test_csv_round_trip_of_catalog_and_legacy(spark, work_dir):
    from basketlens.sources.stages import write_csv
    from basketlens.sources.tables import read_catalog_csv, read_legacy_export
    root = data_root("sf0.01")
    catalog = spark.read.parquet(f"{root}/supplier_catalog.parquet")
    back = read_catalog_csv(spark, write_csv(catalog, os.path.join(work_dir, "catalog_csv")))
    assert back.schema == catalog.schema or [f.dataType for f in back.schema] == [f.dataType for f in catalog.schema]
    assert back.count() == catalog.count()
    assert back.exceptAll(catalog).count() == 0
    legacy = read_legacy_export(spark, f"{root}/legacy_customers.parquet")
    legacy_back = read_legacy_export(spark, write_csv(legacy, os.path.join(work_dir, "legacy_csv")), fmt="csv")
    assert legacy_back.exceptAll(legacy).count() == 0 and legacy.exceptAll(legacy_back).count() == 0


def test_stream_jobs_read_tables_of_part_files(spark, work_dir):
    """A table may be one file or a folder of part files; both give the same rows."""
    whole, parts = data_root("sf0.001"), os.path.join(work_dir, "parts")
    for name in ("web_sessions", "order_items", "shop_orders", "products"):
        os.makedirs(os.path.join(parts, f"{name}.parquet"))
        _land(_split(f"{whole}/{name}.parquet", 3), os.path.join(parts, f"{name}.parquet"), "part")
    for job in (jobs.incremental_order_lines_ingest, jobs.streaming_session_engagement,
                jobs.streaming_weekly_active_customers, jobs.streaming_category_month_revenue):
        streamed = _rows(job(spark, parts))
        assert streamed[0]
        assert not compare_rows(*streamed, *_rows(job(spark, whole)))


def test_sessions_are_remembered_across_batches(spark, work_dir):
    root = data_root("sf0.001")
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    pieces = _split(f"{root}/web_sessions.parquet", 2)
    _land([pieces[0], pieces[1], pieces[0]], landing, "web_sessions")  # the first part is delivered twice
    feed = feeds.read_feed(spark, landing, WEB_SESSIONS, bytes_per_batch=1)
    target = os.path.join(work_dir, "engagement")
    feeds.run_complete(feeds.session_engagement_stream(feed), target, os.path.join(work_dir, "ck"))
    assert not compare_rows(*_rows(spark.read.parquet(target)), *_rows(jobs.streaming_session_engagement(spark, root)))
