"""Cleaning of the legacy CRM export: dates, headers, junk rows, identity and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import parse_mixed_date
from basketlens.functions.text import contains_ignore_case, strip_spaces, title_case_runs

# Legacy header -> shop column name, keyed by the header stripped, lower-cased
# and with spaces as underscores (so "Customer Name " and "customer_name" agree).
LEGACY_HEADER_MAP = {
    "customer_name": "name",
    "email_addr": "email",
    "signup_dt": "signup_dt",
    "home_city": "city",
    "marketing_segment": "segment",
}


def add_signup_date(legacy: DataFrame, raw: str = "signup_dt", out: str = "signup_date") -> DataFrame:
    """Add the parsed signup date (first matching layout, else NULL)."""
    return legacy.withColumn(out, parse_mixed_date(raw))


def parse_mixed_dates(legacy: DataFrame, raw: str = "signup_dt") -> DataFrame:
    """One row per distinct raw date text (NULL included) with its parsed date."""
    return (legacy.select(F.col(raw).alias("raw_value")).distinct()
            .withColumn("signup_date", parse_mixed_date("raw_value")))


def unparsed_dates(legacy: DataFrame, raw: str = "signup_dt") -> DataFrame:
    """Raw date texts that no layout parses (NULL included), with how many rows carry each."""
    return (legacy.where(parse_mixed_date(raw).isNull())
            .groupBy(F.col(raw).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n")))


def normalize_headers(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Strip white space from the header names and rename them to the shop's names."""
    mapping = LEGACY_HEADER_MAP if mapping is None else mapping
    renamed = []
    for name in df.columns:
        stripped = name.strip()
        key = "_".join(stripped.lower().split())
        renamed.append(F.col(f"`{name}`").alias(mapping.get(key, stripped)))
    return df.select(*renamed)


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are NULL in every column; empty strings count as values."""
    return df.dropna(how="all")


def is_test_account(name: str, email: str, word: str = "test") -> Column:
    """Whether the name or email contains ``word`` in any case; NULL is not a match."""
    return contains_ignore_case(name, word) | contains_ignore_case(email, word)


def drop_test_accounts(df: DataFrame, name: str = "customer_name", email: str = "email_addr",
                       word: str = "test") -> DataFrame:
    """Drop rows whose name or email contains ``word`` in any case; NULL is not a match."""
    return df.where(~is_test_account(name, email, word))


def normalize_identity(df: DataFrame, name: str = "name", email: str = "email") -> DataFrame:
    """Add ``name_clean`` (stripped, each letter run capitalised) and ``email_clean`` (stripped, lower case)."""
    return df.withColumns({
        "name_clean": title_case_runs(strip_spaces(name)),
        "email_clean": F.lower(strip_spaces(email)),
    })


def dedup_keep_latest(df: DataFrame, key: str = "email_clean", order: str = "signup_date",
                      null_keys: str = "collapse") -> DataFrame:
    """One row per ``key``: the one with the latest ``order``, a NULL ``order`` counting as latest.

    Written as an aggregate (``max_by``) rather than a window, so each task
    pre-reduces its rows per key before the shuffle and a hot key (such as the
    NULL email of every guest) never lands whole in one task. Ties on
    ``order`` go to the largest remaining column values, deterministically.
    ``null_keys='collapse'`` treats all NULL keys as one group; ``'keep'``
    passes rows with a NULL key through unchanged.
    """
    others = [c for c in df.columns if c not in (key,)]
    ranking = F.struct(F.col(order).isNull(), F.col(order), *[F.col(c) for c in others if c != order])
    groups = df if null_keys == "collapse" else df.where(F.col(key).isNotNull())
    kept = (groups.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in others]), ranking).alias("_row"))
            .select(key, "_row.*")
            .select(*df.columns))
    if null_keys == "keep":
        kept = kept.unionByName(df.where(F.col(key).isNull()))
    return kept


def flag_name_duplicates(df: DataFrame, name: str = "name_clean", email: str = "email_clean") -> DataFrame:
    """Names shared by at least two email-less rows, with how many rows share each."""
    return (df.where(F.col(email).isNull())
            .groupBy(name)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def prepare_legacy(legacy: DataFrame) -> DataFrame:
    """Parse dates, fix headers, drop blank and test rows, normalise identity (no deduplication)."""
    with_dates = add_signup_date(legacy)
    renamed = normalize_headers(with_dates)
    kept = drop_test_accounts(drop_blank_rows(renamed), name="name", email="email")
    return normalize_identity(kept)


def clean_legacy_customers(legacy: DataFrame) -> DataFrame:
    """Whole legacy cleaning, ending with one row per normalised email (the latest signup)."""
    prepared = prepare_legacy(legacy).select(
        "name", "email", "signup_dt", "city", "segment", "signup_date", "name_clean", "email_clean")
    return dedup_keep_latest(prepared)


# Reference SQL (DuckDB dialect) for the tests.

PARSED_SIGNUP_DATE_SQL = """
CASE
  WHEN regexp_full_match(signup_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    THEN CAST(try_strptime(signup_dt, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(signup_dt, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
       AND lower(split_part(signup_dt, ' ', 1)) IN ('january', 'february', 'march', 'april', 'may', 'june', 'july',
                                                     'august', 'september', 'october', 'november', 'december')
    THEN CAST(try_strptime(signup_dt, '%B %d, %Y') AS DATE)
  WHEN regexp_full_match(signup_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN CAST(try_strptime(signup_dt, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(signup_dt, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
    THEN CAST(try_strptime(signup_dt, '%d-%b-%Y') AS DATE)
END
"""

PARSE_MIXED_DATES_SQL = f"""
SELECT signup_dt AS raw_value, {PARSED_SIGNUP_DATE_SQL} AS signup_date
FROM (SELECT DISTINCT signup_dt FROM legacy_customers)
"""

UNPARSED_DATES_SQL = f"""
SELECT signup_dt AS raw_value, COUNT(*) AS n
FROM legacy_customers
WHERE ({PARSED_SIGNUP_DATE_SQL}) IS NULL
GROUP BY signup_dt
"""

NORMALIZE_HEADERS_SQL = """
SELECT customer_name AS name, email_addr AS email, signup_dt, home_city AS city, marketing_segment AS segment
FROM legacy_customers
"""

DROP_BLANK_ROWS_SQL = """
SELECT * FROM legacy_customers
WHERE NOT (customer_name IS NULL AND email_addr IS NULL AND signup_dt IS NULL AND home_city IS NULL
           AND marketing_segment IS NULL)
"""

DROP_TEST_ACCOUNTS_SQL = """
SELECT * FROM legacy_customers
WHERE NOT (COALESCE(contains(lower(customer_name), 'test'), FALSE) OR COALESCE(contains(lower(email_addr), 'test'), FALSE))
"""
