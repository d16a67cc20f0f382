"""Every job with a SQL statement of its result agrees with DuckDB running that statement."""

import pytest

from basketlens.operators import ( customers,
                                  rfm, sales, sales_cube)
from basketlens.plans import jobs
from basketlens.sources import tables
from tests.support import data_root, duck


def test_sql_batch_statements_match_dataframe_forms(spark):
    """The portable statements run by the SQL batch give the DataFrame functions' rows in Spark too."""
    root = data_root("sf0.01")
    t = tables.ShopTables(spark, root)
    for name in tables.CORE_TABLES:
        t.read(name).createOrReplaceTempView(name)
    from tests.support import compare_rows
    for name in sales.BUSINESS_QUERIES:
        df = getattr(jobs, name)(spark, root)
        via_sql = spark.sql(sales.business_sql(name))
        problems = compare_rows([tuple(r) for r in df.collect()], df.columns,
                                [tuple(r) for r in via_sql.collect()], via_sql.columns)
        assert not problems, (name, problems)


def test_segment_migration_compares_the_segments_of_two_dates(spark):
    root, found = data_root("sf0.001"), []
    for day in ("2023-12-31", "2024-12-31"):
        con = duck(root)
        con.execute(f"""CREATE OR REPLACE VIEW shop_orders AS SELECT * FROM read_parquet('{root}/shop_orders.parquet')
                        WHERE order_date <= DATE '{day}'""")
        found.append({row[0]: row[-1] for row in con.sql(rfm.RFM_SEGMENTS_SQL).fetchall()})
    before, after = found
    expected = {(c, before[c], after[c]) for c in before if before[c] != after[c]}
    assert expected and {tuple(row) for row in jobs.segment_migration(spark, root).collect()} == expected
