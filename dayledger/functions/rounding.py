"""Half-even rounding to a number of decimal places, as the published figures use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """``rint(x * 10^places) / 10^places``: ties go to the even neighbour of the scaled value."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct_change(cur: Column, prev: Column) -> Column:
    """Percent change rounded to one place; null when the base is zero or missing."""
    return round_half_even(safe_div(F.lit(100.0) * (cur - prev), prev), 1)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null for a zero or missing divisor (ANSI mode would raise)."""
    return num / F.nullif(den, F.lit(0))


# Fixed-point type measures are summed in: wide enough for any archive total, fine enough to
# keep every digit a double carries for daily figures.
SUM_DECIMAL = "decimal(38,10)"


def exact_sum(col: Column | str) -> Column:
    """Sum of a double measure that does not depend on row or partition order.

    Floating-point addition is not associative, so a plain ``sum`` can change in its last bits
    with the partitioning; summing in fixed point and casting back gives the same double on any
    cluster layout.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(SUM_DECIMAL)).cast("double")


def exact_avg(col: Column | str) -> Column:
    """Mean of the non-null values of a measure, summed in fixed point."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.nullif(F.count(c), F.lit(0))
