"""Gap-aware KPIs of clean daily series.

A series is a caller-chosen key (default station and product). Every figure is relative to
the series' own latest clean day (``last_date``), never to today. Months are calendar months;
a month without rows is a gap, so growth compares against the true previous calendar month
or the same month a year earlier, and yields nothing when that month is missing.

The daily table holds at most one row per series and date, so a series is bounded by its date
span; per-series windows therefore stay small however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.calendar import month_key, shift_month_key
from dayledger.functions.rounding import (SUM_DECIMAL, exact_avg, exact_sum, pct_change,
                                         round_half_even, safe_div)
from dayledger.operators.joins import null_safe_join
from dayledger.schemas import PAY_METHODS, SERIES


def _z(c: str) -> F.Column:
    """A measure with missing values counted as 0."""
    return F.coalesce(F.col(c), F.lit(0.0))


def with_calendar(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Month key, year and the series' latest date on every clean row."""
    return (clean
            .withColumn("month", month_key(F.col("date")))
            .withColumn("year", F.year("date"))
            .withColumn("last_date", F.max("date").over(Window.partitionBy(*series))))


def calendar_columns(clean: DataFrame) -> DataFrame:
    """Month, year, day, neighbouring month keys and month length of each clean row."""
    month = month_key(F.col("date"))
    return clean.select(
        *SERIES, "date",
        month.alias("month"),
        F.year("date").alias("year"),
        F.dayofmonth("date").alias("day"),
        shift_month_key(month, -1).alias("prev_month"),
        shift_month_key(month, -12).alias("same_month_last_year"),
        F.dayofmonth(F.last_day("date")).alias("days_in_month"))


def monthly_sums(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Unrounded monthly volume and revenue and reported days per series."""
    return (clean.withColumn("month", month_key(F.col("date")))
            .groupBy(*series, "month")
            .agg(exact_sum(_z("volume")).alias("volume"),
                 exact_sum(_z("revenue")).alias("revenue"),
                 F.count("date").alias("days")))


def monthly_rollup(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """r1 volume, r0 revenue, days and r2 average price per series and month."""
    m = monthly_sums(clean, series)
    return m.select(*series, "month",
                    round_half_even("volume", 1).alias("volume"),
                    round_half_even("revenue", 0).alias("revenue"),
                    "days",
                    round_half_even(safe_div(F.col("revenue"), F.col("volume")), 2)
                    .alias("price_avg"))


def series_coverage(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    return clean.groupBy(*series).agg(F.min("date").alias("first_date"),
                                      F.max("date").alias("last_date"),
                                      F.count("date").alias("days"))


def period_totals(clean: DataFrame, days: int = profile.TRAILING_DAYS,
                  series: list[str] = SERIES) -> DataFrame:
    """Month-to-date, year-to-date and trailing-window aggregates in one pass per series."""
    c = with_calendar(clean, series)
    last_month = month_key(F.col("last_date"))
    in_month = F.col("month") == last_month
    in_year = (F.col("year") == F.year("last_date")) & (F.col("date") <= F.col("last_date"))
    trailing = F.col("date") > F.date_sub(F.col("last_date"), days)
    return c.groupBy(*series).agg(
        F.max("last_date").alias("last_date"),
        exact_sum(F.when(in_month, _z("volume"))).alias("mtd_volume"),
        exact_sum(F.when(in_month, _z("revenue"))).alias("mtd_revenue"),
        F.count(F.when(in_month, F.col("date"))).alias("mtd_days"),
        exact_sum(F.when(in_year, _z("volume"))).alias("ytd_volume"),
        exact_sum(F.when(in_year, _z("revenue"))).alias("ytd_revenue"),
        exact_avg(F.when(trailing, F.col("volume"))).alias("avg_volume"),
        exact_avg(F.when(trailing, F.col("revenue"))).alias("avg_revenue"),
        F.count(F.when(trailing, F.lit(1))).alias("n_days"))


def month_to_date(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    t = period_totals(clean, series=series)
    return t.select(*series, month_key(F.col("last_date")).alias("current_month"),
                    round_half_even(F.coalesce("mtd_volume", F.lit(0.0)), 0).alias("mtd_volume"),
                    round_half_even(F.coalesce("mtd_revenue", F.lit(0.0)), 0).alias("mtd_revenue"),
                    "mtd_days")


def year_to_date(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    t = period_totals(clean, series=series)
    return t.select(*series, F.year("last_date").alias("year"),
                    round_half_even(F.coalesce("ytd_volume", F.lit(0.0)), 0).alias("ytd_volume"),
                    round_half_even(F.coalesce("ytd_revenue", F.lit(0.0)), 0).alias("ytd_revenue"))


def trailing_average(clean: DataFrame, days: int = profile.TRAILING_DAYS,
                     series: list[str] = SERIES) -> DataFrame:
    """Mean daily volume (r1) and revenue (r0) over rows dated after ``last_date - days``."""
    t = period_totals(clean, days, series)
    return t.select(*series, round_half_even("avg_volume", 1).alias("avg_daily_volume"),
                    round_half_even("avg_revenue", 0).alias("avg_daily_revenue"), "n_days")


def latest_day(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Values of each series' latest clean row; a missing price stays missing."""
    latest = F.max_by(F.struct("date", "volume", "revenue", "price"), F.col("date"))
    return (clean.groupBy(*series).agg(latest.alias("l"))
            .select(*series, F.col("l.date").alias("as_of"),
                    month_key(F.col("l.date")).alias("current_month"),
                    round_half_even("l.volume", 1).alias("latest_volume"),
                    round_half_even("l.revenue", 0).alias("latest_revenue"),
                    round_half_even("l.price", 2).alias("current_price")))


def ranked_months(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Unrounded monthly sums with ``rank`` 1 for the latest month with data."""
    w = Window.partitionBy(*series).orderBy(F.col("month").desc())
    return monthly_sums(clean, series).withColumn("rank", F.row_number().over(w))


def reference_month(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Second-latest month with data per series (series with one month have none)."""
    return (ranked_months(clean, series).where(F.col("rank") == 2)
            .select(*series, F.col("month").alias("reference_month")))


def _growth_against(clean: DataFrame, offset: int, series: list[str]) -> DataFrame:
    months = ranked_months(clean, series)
    ref = months.where(F.col("rank") == 2).select(
        *series, F.col("month"), F.col("volume").alias("v"), F.col("revenue").alias("r"),
        shift_month_key(F.col("month"), offset).alias("base_month"))
    base = months.select(*series, F.col("month").alias("base_month"),
                         F.col("volume").alias("bv"), F.col("revenue").alias("br"))
    return null_safe_join(ref, base, [*series, "base_month"])


def mom_growth(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Reference month against the previous calendar month (no row across a gap)."""
    g = _growth_against(clean, -1, series)
    return g.select(*series, "month",
                    pct_change(F.col("v"), F.col("bv")).alias("volume_pct"),
                    pct_change(F.col("r"), F.col("br")).alias("revenue_pct"))


def yoy_growth(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Reference month against the same month a year earlier, with both revenues."""
    g = _growth_against(clean, -12, series)
    return g.select(*series, "month",
                    pct_change(F.col("v"), F.col("bv")).alias("volume_pct"),
                    pct_change(F.col("r"), F.col("br")).alias("revenue_pct"),
                    round_half_even("r", 0).alias("revenue"),
                    round_half_even("br", 0).alias("revenue_prev"))


def best_day(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Highest-volume day (missing volumes last), earliest date on ties."""
    order = F.struct(F.col("volume").isNotNull().alias("has"), F.col("volume").alias("v"),
                     F.datediff(F.lit("9999-12-31").cast("date"), F.col("date")).alias("d"))
    best = F.max_by(F.struct("date", "volume", "revenue"), order)
    return (clean.groupBy(*series).agg(best.alias("b"))
            .select(*series, F.col("b.date").alias("date"),
                    round_half_even("b.volume", 1).alias("volume"),
                    round_half_even("b.revenue", 0).alias("revenue")))


def trailing_months(clean: DataFrame, n: int = profile.TRAILING_MONTHS,
                    series: list[str] = SERIES) -> DataFrame:
    """The ``n`` latest months with data, latest marked incomplete."""
    return (ranked_months(clean, series).where(F.col("rank") <= n)
            .select(*series, "month", round_half_even("volume", 1).alias("volume"),
                    round_half_even("revenue", 0).alias("revenue"), "days",
                    F.col("rank").cast("int").alias("rank"),
                    (F.col("rank") == 1).alias("incomplete")))


def recent_daily(clean: DataFrame, days: int = profile.RECENT_DAYS,
                 series: list[str] = SERIES) -> DataFrame:
    """Clean rows after ``last_date - days``; gaps stay gaps."""
    c = with_calendar(clean, series)
    return (c.where(F.col("date") > F.date_sub(F.col("last_date"), days))
            .select(*series, "date", round_half_even("volume", 1).alias("volume"),
                    round_half_even("revenue", 0).alias("revenue")))


def payment_mix(clean: DataFrame, days: int = profile.TRAILING_DAYS,
                series: list[str] = SERIES) -> DataFrame:
    """r2 revenue per payment method over the reference month (or the only month), falling
    back to the trailing window when that month's volume sums to 0. Positive totals only."""
    c = with_calendar(clean, series)
    months = ranked_months(clean, series)
    pool_month = (months.where(F.col("rank") <= 2)
                  .groupBy(*series)
                  .agg(F.max_by(F.struct("month", "volume"), F.col("rank")).alias("p"))
                  .select(*series, F.col("p.month").alias("pool_month"),
                          (F.col("p.volume") == 0).alias("fallback")))
    pooled = null_safe_join(c, pool_month, series).where(
        F.when(F.col("fallback"), F.col("date") > F.date_sub(F.col("last_date"), days))
         .otherwise(F.col("month") == F.col("pool_month")))
    sums = pooled.groupBy(*series).agg(
        *[exact_sum(_z(f"pay_{m}_rev")).alias(m) for m in PAY_METHODS])
    long = sums.unpivot(series, PAY_METHODS, "method", "total")
    return (long.where(F.col("total") > 0)
            .select(*series, "method", round_half_even("total", 2).alias("amount")))


def seasonality(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """Per series and year, twelve r0 monthly volumes (0.0 for months without rows)."""
    month = F.month("date")
    sums = [F.coalesce(exact_sum(F.when(month == i, _z("volume"))), F.lit(0.0)) for i in range(1, 13)]
    return (clean.groupBy(*series, F.year("date").alias("year"))
            .agg(F.array(*[F.rint(s) for s in sums]).alias("months")))


def combined_headline(clean: DataFrame) -> DataFrame:
    """Across all series: latest calendar year's revenue, total revenue, rows and span."""
    by_year = clean.groupBy(F.year("date").alias("year")).agg(
        F.sum(_z("revenue").cast(SUM_DECIMAL)).alias("rev"), F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first"), F.max("date").alias("last"))
    return by_year.agg(
        F.max("year").alias("latest_year"),
        round_half_even(F.max_by("rev", "year").cast("double"), 0).alias("ytd_revenue"),
        round_half_even(F.sum("rev").cast("double"), 0).alias("total_revenue"),
        F.sum("n").cast("long").alias("total_records"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"))


def trend_verdict(mom: DataFrame, yoy: DataFrame, flat: float = profile.FLAT_GROWTH_PCT,
                  series: list[str] = SERIES) -> DataFrame:
    """Up, down or flat on each available revenue growth figure."""
    both = (mom.select(*series, F.lit("mom").alias("kind"), F.col("revenue_pct").alias("pct"))
            .unionByName(yoy.select(*series, F.lit("yoy").alias("kind"),
                                    F.col("revenue_pct").alias("pct"))))
    return (both.where(F.col("pct").isNotNull())
            .select(*series, "kind", "pct",
                    F.when(F.abs("pct") < flat, "flat").when(F.col("pct") > 0, "up")
                     .otherwise("down").alias("verdict"),
                    F.abs("pct").alias("magnitude")))


def month_pace(mtd: DataFrame, latest: DataFrame, trailing: DataFrame,
               ahead: float = profile.PACE_AHEAD, behind: float = profile.PACE_BEHIND,
               series: list[str] = SERIES) -> DataFrame:
    """Pace of the current month: month-to-date revenue per elapsed day against the trailing
    daily average; elapsed days are the day of month of the latest date."""
    j = null_safe_join(null_safe_join(mtd.select(*series, "mtd_revenue"),
                                      latest.select(*series, "as_of"), series),
                       trailing.select(*series, "avg_daily_revenue"), series)
    elapsed = F.dayofmonth("as_of").cast("double")
    ratio = F.when((elapsed > 0) & (F.col("avg_daily_revenue") > 0),
                   safe_div(safe_div(F.col("mtd_revenue"), elapsed), F.col("avg_daily_revenue")))
    return j.select(*series, ratio.alias("ratio")).select(
        *series, "ratio",
        F.when(F.col("ratio") >= ahead, "ahead").when(F.col("ratio") <= behind, "behind")
         .when(F.col("ratio").isNotNull(), "similar").alias("pace"))


def station_ranking(clean: DataFrame, series: list[str] = SERIES,
                    group: str = "product") -> DataFrame:
    """Per ``group`` value (product) and month: every series' volume and revenue, its rank
    by volume (ties share a rank) and its share of the month's total volume.

    The window is per product and month, so it holds one row per station of that month.
    """
    months = monthly_sums(clean, series)
    peers = Window.partitionBy(group, "month")
    total = F.sum(F.col("volume").cast(SUM_DECIMAL)).over(peers).cast("double")
    return months.select(
        group, "month", *[s for s in series if s != group],
        round_half_even("volume", 1).alias("volume"),
        round_half_even("revenue", 0).alias("revenue"),
        F.rank().over(peers.orderBy(F.col("volume").desc())).cast("int").alias("volume_rank"),
        round_half_even(safe_div(F.col("volume"), total), 4).alias("volume_share"))


def growth_drivers(clean: DataFrame) -> DataFrame:
    """Revenue growth of the network per product and month against a year earlier, over the stations
    that reported in both months, split into a volume and a price effect.

    Every station month is counted twice, as itself and as the base of the month a year later, so the
    daily rows are read once and no join is needed.
    """
    months = monthly_sums(clean.where("product IS NOT NULL AND date IS NOT NULL"))
    figures = F.struct("volume", "revenue")
    none = F.lit(None).cast("struct<volume: double, revenue: double>")
    roles = months.select(*SERIES, F.inline(F.array(
        F.struct(F.col("month"), figures.alias("now"), none.alias("before")),
        F.struct(shift_month_key(F.col("month"), 12).alias("month"), none.alias("now"),
                 figures.alias("before")))))
    paired = (roles.groupBy(*SERIES, "month")
              .agg(F.max("now").alias("now"), F.max("before").alias("before"))
              .where("now IS NOT NULL AND before IS NOT NULL"))
    total = paired.groupBy("product", "month").agg(
        F.count(F.lit(1)).alias("n_stations"),
        exact_sum("now.volume").alias("volume"), exact_sum("now.revenue").alias("revenue"),
        exact_sum("before.volume").alias("volume_prev"),
        exact_sum("before.revenue").alias("revenue_prev"))
    effect = safe_div((F.col("volume") - F.col("volume_prev")) * F.col("revenue_prev"),
                      F.col("volume_prev"))
    return total.withColumn("volume_effect", effect).withColumn(
        "price_effect", F.col("revenue") - F.col("revenue_prev") - F.col("volume_effect"))


def headline_kpis(clean: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """One row per series with its latest day, running totals, trailing averages, growth and best day.
    Growth is missing where the month to compare with has no rows."""
    totals = period_totals(clean, series=series).select(
        *series,
        round_half_even(F.coalesce("mtd_volume", F.lit(0.0)), 0).alias("mtd_volume"),
        round_half_even(F.coalesce("mtd_revenue", F.lit(0.0)), 0).alias("mtd_revenue"), "mtd_days",
        round_half_even(F.coalesce("ytd_volume", F.lit(0.0)), 0).alias("ytd_volume"),
        round_half_even(F.coalesce("ytd_revenue", F.lit(0.0)), 0).alias("ytd_revenue"),
        round_half_even("avg_volume", 1).alias("avg_daily_volume_30"),
        round_half_even("avg_revenue", 0).alias("avg_daily_revenue_30"))
    growth = [g(clean, series).select(*series, F.col("month").alias(f"{name}_month"),
                                      F.col("volume_pct").alias(f"{name}_volume_pct"),
                                      F.col("revenue_pct").alias(f"{name}_revenue_pct"))
              for name, g in (("mom", mom_growth), ("yoy", yoy_growth))]
    best = best_day(clean, series).select(*series, *[F.col(c).alias(f"best_{c}")
                                                     for c in ("date", "volume", "revenue")])
    out = latest_day(clean, series)
    for part in (totals, *growth, best):
        out = null_safe_join(out, part, series, "left")
    return out
