"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four signup-date layouts of the legacy export, tried in this order. The
# regular expression fixes the whole shape (4-digit years, no padding, no
# time); the pattern then parses it strictly, so impossible dates give NULL.
LEGACY_DATE_FORMATS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),            # 2024-03-10
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),     # August 05, 2019
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),            # 01/25/2024
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),      # 23-Jul-2020
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_date(c: str | Column) -> Column:
    """First of the four legacy layouts that parses the whole value; else NULL."""
    value = col(c)
    return F.coalesce(*[
        F.when(value.rlike(shape), F.try_to_date(value, pattern))
        for shape, pattern in LEGACY_DATE_FORMATS
    ])


def week_ending(c: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding the date."""
    return F.next_day(F.date_sub(col(c).cast("date"), 1), "Sun")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(col(c).cast("date"), "month")


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(col(c), "yyyy-MM")
