"""Aggregate expressions shared by the summaries.

All of them are algebraic (count, sum, min, max), so Spark combines them map-side before
the shuffle and a hot route costs one partial row per map task, not one task of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows() -> Column:
    """Rows per group, NULL durations included."""
    return F.count(F.lit(1))


def mean(c: Column | str) -> Column:
    """Unrounded mean of the non-NULL values as DOUBLE; NULL when there are none."""
    return F.avg(_c(c).cast("double"))


def exact_decimal_mean(c: Column | str, scale: int, places: int = 6) -> Column:
    """Mean of a DECIMAL column with ``scale`` digits, rounded half away from zero to
    ``places`` decimals, as DOUBLE; NULL when the group has no value.

    The sum is exact (decimal) and the quotient is rounded with integer arithmetic, so a
    group of any size rounds exactly: 10.00 three times and 10.01 once give 10.0025, and
    4/3 gives 1.333333. Spark's decimal ``avg`` rounds twice (or divides in floating
    point for narrow decimals), which can miss a tie by one unit in the last place.
    """
    return mean_of_partials(F.sum(_c(c).cast("decimal(38,%d)" % scale)), F.count(_c(c)), scale, places)


def mean_of_partials(decimal_sum: Column, n: Column, scale: int, places: int = 6) -> Column:
    """The exact rounded mean from a DECIMAL sum with ``scale`` digits and a count, so
    partial sums and counts from a finer grouping can be combined first."""
    unscaled_sum = (decimal_sum * F.lit(10**scale)).cast("long")
    return rounded_quotient(unscaled_sum, n, 10 ** (places - scale), places)


def rounded_quotient(s: Column, n: Column, factor: int, places: int) -> Column:
    """round_half_away_from_zero(s * factor / n) / 10**places as DOUBLE, for LONG s and n.

    Writing s = n*a + b with |b| < n gives s*factor/n = a*factor + b*factor/n, so every
    intermediate stays within LONG for means below 10**13 and groups below 10**14 rows.
    """
    a = F.call_function("div", s, n)
    b = s - a * n
    scaled_b = b * F.lit(factor)
    q = F.call_function("div", scaled_b, n)
    r = scaled_b - q * n
    bump = F.when(F.abs(r) * 2 >= n, F.signum(r).cast("long")).otherwise(F.lit(0).cast("long"))
    units = a * F.lit(factor) + q + bump
    return F.when(n > 0, units.cast("double") / F.lit(float(10**places)))
