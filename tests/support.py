"""Helpers for the tests: DuckDB views over the test tables and order-free result comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "reviews", "web_sessions",
          "legacy_customers", "supplier_catalog")


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd`` under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, datetime.datetime):
        return ("ts", v)
    if isinstance(v, datetime.date):
        return ("date", v)
    return ("v", v)


def _key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, kind, ""))
        elif kind == "num":
            out.append((1, "num", "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((1, kind, str(v)))
    return out


def _close(a, b, tol):
    ka, va = a
    kb, vb = b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "num" or kb == "num":
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    if ka == "dec" and kb == "dec":
        return va == vb
    return va == vb


def compare_rows(spark_rows, spark_cols, duck_rows, duck_cols, tol=1e-9):
    """Return a list of problems (empty when the two results hold the same rows in any order)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}")
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {[v for _, v in ra]} vs {[v for _, v in rb]}")
            if len(problems) > 5:
                break
    return problems


def compare_with_sql(df, con, sql, tol=1e-9):
    rel = con.sql(sql)
    return compare_rows([tuple(r) for r in df.collect()], df.columns, rel.fetchall(), rel.columns, tol)
