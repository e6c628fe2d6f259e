"""Calendar helpers for monthly and yearly KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(d: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def month_start(key: Column) -> Column:
    """First day of a 'yyyy-MM' key, null for keys that are not a real month."""
    return F.when(key.rlike(r"^\d{4}-(0[1-9]|1[0-2])$"),
                  F.try_to_date(F.concat(key, F.lit("-01")), "yyyy-MM-dd"))


def shift_month_key(key: Column, months: int) -> Column:
    """'yyyy-MM' key moved by a number of calendar months."""
    return month_key(F.add_months(month_start(key), months))
