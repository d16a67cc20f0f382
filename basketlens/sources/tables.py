"""Reading the shop's tables with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.schemas import CORE_TABLES, LEGACY_CUSTOMERS, SCHEMAS, SUPPLIER_CATALOG

# Missing-value tokens of the legacy export, the set pandas' CSV reader treats
# as NULL by default. Matching is exact: case and spaces count.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class ShopTables:
    """Lazy handles on the raw tables under one folder.

    Each property is a plain lazy read; nothing is scanned until an action,
    and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.read("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.read("order_items")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @cached_property
    def web_sessions(self) -> DataFrame:
        return self.read("web_sessions")

    @cached_property
    def legacy_customers(self) -> DataFrame:
        return self.read("legacy_customers")

    @cached_property
    def supplier_catalog(self) -> DataFrame:
        return self.read("supplier_catalog")


def ingest_core_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the six shop tables with declared schemas; one row per table with its size.

    Dates stay DATE and ``session_date`` stays TIMESTAMP_NTZ, so no session time
    zone can shift them. Nothing is filtered or repaired. Counting Parquet rows
    reads only footers, so the manifest is cheap at any size.
    """
    parts = [
        read_table(spark, root, name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in CORE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def nullify_tokens(df: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Turn values exactly equal to a missing-value token into NULL, column by column."""
    token_list = list(tokens)
    return df.select(*[
        F.when(F.col(c).isin(token_list), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        for c in df.columns
    ])


def read_legacy_export(spark: SparkSession, path: str, fmt: str = "parquet",
                       tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Read the legacy CRM export as text and map missing-value tokens to NULL.

    ``fmt='csv'`` reads a quoted CSV with a header line and the export's
    columns in their usual order, whatever the header calls them. All columns
    are text; nothing is inferred.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
               .option("lineSep", "\n").schema(LEGACY_CUSTOMERS).csv(path))
    else:
        raw = spark.read.schema(LEGACY_CUSTOMERS).parquet(path)
    return nullify_tokens(raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]), tokens)


def read_catalog_csv(spark: SparkSession, path: str, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Read a supplier catalog CSV export: text first, missing-value tokens to NULL, then typed.

    Headers are stripped of padding; values that do not parse as the
    declared type become NULL (``try_cast``) instead of failing the job.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("lineSep", "\n").option("inferSchema", False).csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    text = nullify_tokens(raw, tokens)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SUPPLIER_CATALOG])


# Reference SQL (DuckDB dialect) for the tests.

INGEST_CORE_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'web_sessions', COUNT(*) FROM web_sessions
"""

_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

READ_LEGACY_EXPORT_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}"
    for c in ("customer_name", "email_addr", "signup_dt", "home_city", "marketing_segment")
) + " FROM legacy_customers"
