"""Statistics helpers: exact quantiles, quintile scores and seeded normal draws."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quantiles(c: str | Column, probs: list[float], places: int) -> Column:
    """Linearly interpolated quantiles at positions ``p * (n - 1)``, as an array.

    Spark's ``percentile`` interpolates in doubles. When the values have at
    most ``k`` decimals, the exact quantile has at most ``k + 2`` (quartiles)
    or ``k + 1`` (quintiles), so rounding the double result to ``places``
    recovers the exact value and it can be compared exactly with the data.
    ``percentile`` keeps one count per distinct value, merged across tasks,
    so its memory follows the number of distinct values, not rows.
    """
    raw = F.percentile(col(c).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
    return F.transform(raw, lambda q: F.round(q, places).cast(f"decimal(28,{places})"))


def count_at_or_below(value: Column, cutoffs: Column, size: int) -> Column:
    """How many of the ``size`` elements of ``cutoffs`` are <= ``value``."""
    total = F.lit(0)
    for i in range(size):
        total = total + F.coalesce((cutoffs[i] <= value).cast("int"), F.lit(0))
    return total


def hashed_uniform(seed: int, index: Column, stream: int) -> Column:
    """A uniform number in (0, 1) derived from (seed, index, stream) by xxhash64.

    The same arguments always give the same number, on any partitioning.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), index, F.lit(stream)), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


# Coefficients of P. J. Acklam's rational approximation of the inverse
# standard normal CDF (relative error below 1.15e-9), in its published order.
_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00)
_P_LOW = 0.02425


def _horner(coefs: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for k in coefs[1:]:
        acc = acc * x + F.lit(k)
    return acc


def inverse_normal_cdf(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1)."""
    q_tail = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = _horner(_C, q_tail) / (_horner(_D, q_tail) * q_tail + F.lit(1.0))
    q_up = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -_horner(_C, q_up) / (_horner(_D, q_up) * q_up + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(_A, r) * q / (_horner(_B, r) * r + F.lit(1.0))
    return (F.when(p < F.lit(_P_LOW), lower)
            .when(p > F.lit(1.0 - _P_LOW), upper)
            .otherwise(central))


def stratified_normal_draws(trial: Column, trials: int, seed: int) -> Column:
    """Standard normal draw number ``trial`` of ``trials``, stratified and seeded.

    Trial t takes a seeded uniform point inside the t-th of ``trials`` equal
    probability strata and maps it through the normal quantile (Latin
    hypercube sampling in one dimension). Every stratum is hit once, so the
    share of draws above any threshold is within 1/trials of the true tail.
    """
    u = (trial.cast("double") + hashed_uniform(seed, trial, 1)) / F.lit(float(trials))
    return inverse_normal_cdf(u)


def selected_quantiles(df: DataFrame, column: str, probs: list[float], buckets: int = 1024) -> list:
    """Exact interpolated quantiles (positions ``p * (n - 1)``) of a column with many distinct values.

    Each pass cuts the ranges that hold the wanted ranks into ``buckets`` equal
    widths and counts the rows of each, until every range is a single value.
    The driver only sees the counts of one pass, at most ``buckets + 1`` for
    each wanted rank, however many rows or ties there are. Values are
    interpolated in the column's own type, so decimals stay exact. Returns
    Python values (None for an empty column).
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n, low, high = values.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
    if n == 0:
        return [None for _ in probs]
    positions = [Decimal(str(p)) * (n - 1) for p in probs]
    ranks = sorted({r for pos in positions for r in (math.floor(pos), math.ceil(pos))})
    picked = _values_at_ranks(values, ranks, low, high, buckets)
    out = []
    for pos in positions:
        lower, upper = picked[math.floor(pos)], picked[math.ceil(pos)]
        share = pos - math.floor(pos)
        out.append(lower + (share if isinstance(lower, Decimal) else float(share)) * (upper - lower))
    return out


def _values_at_ranks(values: DataFrame, ranks: list[int], low, high, buckets: int) -> dict:
    """The values at the given ranks (from 0) of the column ``v``, whose range is ``low`` to ``high``."""
    picked, ranges = {}, [(low, high, 0, ranks)]  # smallest and largest value, rows below, ranks inside
    while ranges:
        place = F.lit(None).cast("int")
        for k, (lo, hi, _, _) in enumerate(ranges):
            # Differences are exact, so the smallest and the largest value never share a bucket.
            share = (F.col("v") - F.lit(lo)).cast("double") / F.lit(float(hi - lo) or 1.0)
            bucket = F.floor(share * F.lit(buckets)).cast("int")
            place = F.when(F.col("v").between(F.lit(lo), F.lit(hi)), F.lit(k * (buckets + 1)) + bucket).otherwise(place)
        counts = (values.select("v", place.alias("place")).where(F.col("place").isNotNull()).groupBy("place")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
        narrowed = []
        for k, (_, _, below, inside) in enumerate(ranges):
            for row in sorted((r for r in counts if r["place"] // (buckets + 1) == k), key=lambda r: r["place"]):
                here = [r for r in inside if below <= r < below + row["n"]]
                if here and row["lo"] == row["hi"]:
                    picked.update(dict.fromkeys(here, row["lo"]))
                elif here:
                    narrowed.append((row["lo"], row["hi"], below, here))
                below += row["n"]
        ranges = narrowed
    return picked
