"""Least-squares revenue trend, in-sample fit and two-month forecast with prediction intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from basketlens.operators.timeseries import MONTHLY_REVENUE_CTE, CATEGORY_MONTH_REVENUE_SQL


def indexed_series(monthly: DataFrame, key: str | None = None) -> DataFrame:
    """Number the months 0, 1, ... in month order (per ``key`` when given).

    Positions, not calendar distance: a missing month leaves no gap.
    """
    w = Window.partitionBy(key).orderBy("month") if key else Window.orderBy("month")
    return monthly.select(*([key] if key else []), "month",
                          F.col("revenue").cast("double").alias("y"),
                          (F.row_number().over(w) - 1).cast("int").alias("x"))


def _fit_columns() -> list:
    n = F.count(F.lit(1))
    slope = F.regr_slope("y", "x")
    intercept = F.regr_intercept("y", "x")
    r2 = F.regr_r2("y", "x")
    enough = n >= 2
    return [
        n.alias("n_months"),
        F.when(enough, intercept).alias("intercept"),
        F.when(enough, slope).alias("slope"),
        F.when(enough, r2).alias("r_squared"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_avgx("y", "x").alias("avgx"),
    ]


def trend_statistics(monthly: DataFrame, key: str | None = None) -> DataFrame:
    """Fit plus the sufficient statistics the forecast interval needs, one row (per key)."""
    series = indexed_series(monthly, key)
    return (series.groupBy(key) if key else series.groupBy()).agg(*_fit_columns())


def fit_trend(monthly: DataFrame) -> DataFrame:
    """``revenue = intercept + slope * month_index`` by least squares, with R squared.

    ``regr_r2`` is 1 for a constant series; fewer than two months give NULLs.
    """
    return trend_statistics(monthly).select("n_months", "intercept", "slope", "r_squared")


def category_trend_fits(category_month: DataFrame) -> DataFrame:
    """The same trend fitted separately per category over its zero-filled months."""
    return trend_statistics(category_month, key="category").select(
        "category", "n_months", "intercept", "slope", "r_squared")


def fitted_trend(monthly: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """In-sample fitted values and residuals, one row per month."""
    fit = fit_trend(monthly) if fit is None else fit
    coef = fit.select(F.struct("intercept", "slope")).scalar()
    fitted = F.col("_coef.intercept") + F.col("_coef.slope") * F.col("x")
    return indexed_series(monthly).withColumn("_coef", coef).select(
        F.col("x").alias("month_index"), "month", F.col("y").alias("revenue"),
        fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))


def revenue_forecast(monthly: DataFrame, horizon: int = 2, z: float = 1.96) -> DataFrame:
    """Point forecast and ``z``-sigma prediction interval for the ``horizon`` months after the series.

    ``se = sqrt(SSres / (n - 2) * (1 + 1/n + (x - xbar)^2 / Sxx))`` with
    ``SSres = Syy - slope * Sxy`` from the aggregate's sufficient statistics.
    """
    stats = trend_statistics(monthly)
    n = F.col("n_months")
    ss_res = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    x = F.col("month_index").cast("double")
    point = F.col("intercept") + F.col("slope") * x
    se = F.sqrt(ss_res / (n - 2) * (F.lit(1.0) + F.lit(1.0) / n + (x - F.col("avgx")) ** 2 / F.col("sxx")))
    with_index = (stats.select("*", F.explode(F.sequence(n, n + (horizon - 1))).alias("_x"))
                  .withColumn("month_index", F.col("_x").cast("int")))
    bound = n >= 3
    return with_index.select(
        "month_index",
        point.alias("point_forecast"),
        F.when(bound, point - F.lit(z) * se).alias("lower_95"),
        F.when(bound, point + F.lit(z) * se).alias("upper_95"),
        "r_squared",
    )


# Reference SQL (DuckDB dialect) for the tests.

def _series_cte(source: str, key: str | None = None) -> str:
    part = f"PARTITION BY {key} " if key else ""
    keep = f"{key}, " if key else ""
    return f""", series AS (
    SELECT {keep}month, CAST(revenue AS DOUBLE) AS y,
           CAST(ROW_NUMBER() OVER ({part}ORDER BY month) - 1 AS DOUBLE) AS x
    FROM {source}
), fit AS (
    SELECT {keep}COUNT(*) AS n_months,
           CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x) END AS slope,
           CASE WHEN COUNT(*) >= 2 THEN regr_r2(y, x) END AS r_squared,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS avgx
    FROM series {"GROUP BY " + key if key else ""}
)"""



FIT_TREND_SQL = "WITH" + MONTHLY_REVENUE_CTE + _series_cte("monthly") + """
SELECT n_months, intercept, slope, r_squared FROM fit
"""

FITTED_TREND_SQL = "WITH" + MONTHLY_REVENUE_CTE + _series_cte("monthly") + """
SELECT CAST(s.x AS INTEGER) AS month_index, s.month, s.y AS revenue,
       f.intercept + f.slope * s.x AS fitted, s.y - (f.intercept + f.slope * s.x) AS residual
FROM series s, fit f
"""

REVENUE_FORECAST_SQL = "WITH" + MONTHLY_REVENUE_CTE + _series_cte("monthly") + """
SELECT CAST(h.idx AS INTEGER) AS month_index,
       f.intercept + f.slope * h.idx AS point_forecast,
       CASE WHEN f.n_months >= 3 THEN f.intercept + f.slope * h.idx - 1.96 * sqrt(
           GREATEST(f.syy - f.slope * f.sxy, 0) / (f.n_months - 2)
           * (1 + 1.0 / f.n_months + (h.idx - f.avgx) * (h.idx - f.avgx) / f.sxx)) END AS lower_95,
       CASE WHEN f.n_months >= 3 THEN f.intercept + f.slope * h.idx + 1.96 * sqrt(
           GREATEST(f.syy - f.slope * f.sxy, 0) / (f.n_months - 2)
           * (1 + 1.0 / f.n_months + (h.idx - f.avgx) * (h.idx - f.avgx) / f.sxx)) END AS upper_95,
       f.r_squared
FROM fit f, (SELECT n_months AS idx FROM fit UNION ALL SELECT n_months + 1 FROM fit) h
"""



CATEGORY_TREND_FITS_SQL = ("WITH grid AS (" + CATEGORY_MONTH_REVENUE_SQL + ")" + _series_cte("grid", "category")
                           + " SELECT category, n_months, intercept, slope, r_squared FROM fit")
