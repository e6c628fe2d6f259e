"""Data-quality analytics over the daily table and the parse bookkeeping.

These read all daily rows, flagged ones included: they exist to find extraction mistakes and
coverage gaps without re-reading the report files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.calendar import month_key, month_start
from dayledger.functions.rounding import SUM_DECIMAL, exact_sum, safe_div
from dayledger.operators.joins import null_safe_join
from dayledger.schemas import ANOMALY_COLUMNS, PAY_VOL_COLUMNS, SERIES


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _pay_volume() -> F.Column:
    total = _z(PAY_VOL_COLUMNS[0])
    for c in PAY_VOL_COLUMNS[1:]:
        total = total + _z(c)
    return total


def payment_mismatch(tolerance: float = profile.PAYMENT_TOLERANCE) -> tuple[F.Column, F.Column]:
    """(checked, failing) predicates of the payment reconciliation."""
    vol, pay = F.col("volume"), _pay_volume()
    checked = (vol > 0) & (pay > 0)
    failing = checked & (safe_div(F.abs(pay - vol), vol) > tolerance)
    return F.coalesce(checked, F.lit(False)), F.coalesce(failing, F.lit(False))


def check_payment_totals(daily: DataFrame, tolerance: float = profile.PAYMENT_TOLERANCE,
                         series: list[str] = SERIES) -> DataFrame:
    checked, failing = payment_mismatch(tolerance)
    return daily.groupBy(*series).agg(F.count_if(checked).alias("checked"),
                                      F.count_if(failing).alias("failing"))


def check_implied_price(daily: DataFrame, tolerance: float = profile.PRICE_MISMATCH_TOLERANCE,
                        series: list[str] = SERIES) -> DataFrame:
    vol, rev, price = F.col("volume"), F.col("revenue"), F.col("price")
    checked = F.coalesce((price > 0) & (vol > 0) & rev.isNotNull(), F.lit(False))
    failing = checked & F.coalesce(safe_div(F.abs(safe_div(rev, vol) - price), price) > tolerance, F.lit(False))
    return daily.groupBy(*series).agg(F.count_if(checked).alias("checked"),
                                      F.count_if(failing).alias("failing"))


def check_inventory(daily: DataFrame, tolerance: float = profile.INVENTORY_TOLERANCE,
                    series: list[str] = SERIES) -> DataFrame:
    vol, inv = F.col("volume"), F.col("inv_ventas")
    checked = F.coalesce(inv.isNotNull() & (vol > 0), F.lit(False))
    within = checked & F.coalesce(safe_div(F.abs(inv - vol), vol) <= tolerance, F.lit(False))
    return daily.groupBy(*series).agg(F.count_if(checked).alias("checked"),
                                      F.count_if(within).alias("within"))


def validation_report(daily: DataFrame, tolerance: float = profile.PAYMENT_TOLERANCE) -> DataFrame:
    """Rows, span, flagged rows and payment issues per series, plus an overall row."""
    _, failing = payment_mismatch(tolerance)
    aggs = [F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(F.coalesce(F.col("flags"), F.lit("")) != "").alias("flagged"),
            F.count_if(failing).alias("payment_issues")]
    per_series = daily.groupBy(*SERIES).agg(*aggs)
    overall = daily.agg(*aggs).select(F.lit(None).cast("long").alias("station_id"),
                                      F.lit(None).cast("string").alias("product"), "*")
    return per_series.unionByName(overall)


def thin_months(daily: DataFrame, min_days: int = profile.THIN_MONTH_DAYS,
                series: list[str] = SERIES) -> DataFrame:
    """Series-months present in the daily table with fewer than ``min_days`` dates."""
    return (daily.groupBy(*series, month_key(F.col("date")).alias("month"))
            .agg(F.count("date").alias("days"))
            .where(F.col("days") < min_days))


def folder_file_counts(manifest: DataFrame, report_files: DataFrame) -> DataFrame:
    """Manifest entries of listed files and their errors, per station and folder month."""
    return (manifest.select("file_id", F.substring("source_file", 1, 7).alias("month"),
                            "error")
            .join(report_files.select("file_id", "station_id"), "file_id", "inner")
            .groupBy("station_id", "month")
            .agg(F.count(F.lit(1)).alias("files"), F.count("error").alias("errors")))


def monthly_coverage(daily: DataFrame, manifest: DataFrame, report_files: DataFrame,
                     series: list[str] = SERIES) -> DataFrame:
    """Per series and month: volume, days against calendar days, volume per day, and the
    folder's file and error counts; ``baseline`` is the series' volume per reported day."""
    months = (daily.groupBy(*series, month_key(F.col("date")).alias("month"))
              .agg(exact_sum(_z("volume")).alias("volume"), F.count("date").alias("days")))
    whole = Window.partitionBy(*series)
    cal_days = F.dayofmonth(F.last_day(month_start(F.col("month"))))
    files = folder_file_counts(manifest, report_files)
    return (null_safe_join(months, files, ["station_id", "month"], "left")
            .select(*series, "month", "volume", "days", cal_days.alias("cal_days"),
                    safe_div(F.col("days"), cal_days).alias("coverage"),
                    safe_div(F.col("volume"), F.col("days")).alias("vol_per_day"),
                    F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("errors", F.lit(0)).alias("errors"),
                    safe_div(F.sum(F.col("volume").cast(SUM_DECIMAL)).over(whole).cast("double"),
                             F.sum("days").over(whole)).alias("baseline")))


def low_volume_months(coverage: DataFrame, n: int = profile.LOW_MONTHS,
                      min_coverage: float = profile.LOW_COVERAGE,
                      series: list[str] = SERIES) -> DataFrame:
    """The ``n`` lowest-volume months per series (ties share a rank), plus thin coverage."""
    w = Window.partitionBy(*series).orderBy("volume")
    return (coverage.withColumn("volume_rank", F.rank().over(w).cast("int"))
            .where((F.col("volume_rank") <= n) | (F.col("coverage") < min_coverage))
            .select(*series, "month", "volume", "days", "coverage", "volume_rank"))


def diagnose_low_months(coverage: DataFrame, n: int = profile.LOW_MONTHS,
                        min_coverage: float = profile.LOW_COVERAGE,
                        series: list[str] = SERIES) -> DataFrame:
    """Short notes on each low month: series edge, parse errors, low average, few days,
    no files."""
    whole = Window.partitionBy(*series)
    edged = (coverage.withColumn("_first", F.min("month").over(whole))
             .withColumn("_last", F.max("month").over(whole)))
    low = low_volume_months(edged, n, min_coverage, series)
    low = null_safe_join(low.select(*series, "month"), edged, [*series, "month"])
    notes = F.concat_ws("; ",
                        F.when(F.col("month") == F.col("_first"), F.lit("first month of series"))
                         .when(F.col("month") == F.col("_last"), F.lit("last month of series")),
                        F.when(F.col("errors") > 0,
                               F.concat(F.col("errors").cast("string"), F.lit(" parse errors"))),
                        F.when((F.col("vol_per_day") < F.col("baseline") / 2) &
                               (F.col("days") >= 10), F.lit("low daily average")),
                        F.when(F.col("days") < F.col("cal_days") / 2, F.lit("few days")),
                        F.when(F.col("files") == 0, F.lit("no files")))
    return low.select(*series, "month", notes.alias("notes"))


def file_yield(files: DataFrame, records: DataFrame, failures: DataFrame,
               months: list[str] | None = None) -> DataFrame:
    """Per eligible file and product, before screening: records, positive-volume records and
    their date span; files without good records get one row with product null."""
    chosen = files if months is None else files.where(F.col("folder_ym").isin(*months))
    good = (records.where(F.col("error").isNull())
            .groupBy("file_id", "product")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("volume") > 0).alias("positive"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    errors = failures.where(F.col("sheet_idx").isNull()).groupBy("file_id").agg(
        F.min("error").alias("error"))
    return (chosen.select("file_id", "source_file")
            .join(good, "file_id", "left")
            .join(errors, "file_id", "left")
            .select("file_id", "source_file", "product",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("positive", F.lit(0)).alias("positive"),
                    "first_date", "last_date", "error"))


def file_month_histogram(records: DataFrame) -> DataFrame:
    """Per file, good records by the month of their own business date."""
    return (records.where(F.col("error").isNull() & F.col("date").isNotNull())
            .groupBy("file_id", month_key(F.col("date")).alias("month"))
            .agg(F.min("source_file").alias("source_file"),
                 F.min("folder_ym").alias("folder_ym"),
                 F.count(F.lit(1)).alias("records"))
            .select("file_id", "source_file", "folder_ym", "month", "records"))


def audit_sample(daily: DataFrame, series: list[str] = SERIES,
                 extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One positive-volume row per series and year: unflagged first, then nearest the 15th,
    then earliest. ``extra`` names further daily columns to carry (e.g. provenance)."""
    order = F.struct(
        (F.coalesce(F.col("flags"), F.lit("")) != "").alias("flagged"),
        F.abs(F.dayofmonth("date") - 15).alias("mid"),
        F.col("date").alias("d"))
    pick = F.min_by(F.struct("date", "volume", "revenue", "flags", "source_file", *extra), order)
    return (daily.where(F.col("volume") > 0)
            .groupBy(*series, F.year("date").alias("year"))
            .agg(pick.alias("p"))
            .select(*series, "year", "p.*"))


def audit_flagged_sample(daily: DataFrame, n: int = 2, series: list[str] = SERIES,
                         extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The audit sample plus the first ``n`` flagged positive-volume days."""
    cols = [*series, "date", "volume", "revenue", "flags", "source_file", *extra]
    sample = audit_sample(daily, series, extra).select(F.lit("sample").alias("kind"), *cols)
    flagged = (daily.where((F.col("volume") > 0) & (F.coalesce(F.col("flags"), F.lit("")) != ""))
               .orderBy(*[F.col(c).asc_nulls_last() for c in ["date", *series]]).limit(n)
               .select(F.lit("flagged").alias("kind"), *cols))
    return sample.unionByName(flagged)


def anomaly_report(screened: DataFrame, daily: DataFrame) -> DataFrame:
    """Every error record, then every flagged daily row; duplicates are kept."""
    errors = (screened.where(F.col("status") == "error")
              .select(F.col("source_file"), F.col("error"), F.lit("").alias("flags")))
    flagged = (daily.where(F.coalesce(F.col("flags"), F.lit("")) != "")
               .select(*[c for c in ANOMALY_COLUMNS if c != "error"],
                       F.lit(None).cast("string").alias("error")))
    return flagged.unionByName(errors, allowMissingColumns=True).select(*ANOMALY_COLUMNS)


def run_summary(screened: DataFrame, daily: DataFrame) -> DataFrame:
    """Counts of a consolidation run: an overall row, one per series and one per year."""
    # Both inputs reduce to one partial-count row; stacking them and summing gives the overall
    # row without joining.
    statuses = screened.select(
        F.lit(0).cast("long").alias("n_daily"), F.lit(0).cast("long").alias("n_flagged"),
        (F.col("status") == "error").cast("long").alias("n_error"),
        (F.col("status") == "ghost").cast("long").alias("n_ghost"),
        (F.col("status") == "future").cast("long").alias("n_future"))
    flagged = (F.coalesce(F.col("flags"), F.lit("")) != "").cast("long")
    days = daily.select(F.lit(1).cast("long").alias("n_daily"), flagged.alias("n_flagged"),
                        *[F.lit(0).cast("long").alias(c) for c in ("n_error", "n_ghost", "n_future")])
    counts = ["n_daily", "n_flagged", "n_error", "n_ghost", "n_future"]
    overall = (statuses.unionByName(days)
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])
               .select(F.lit("all").alias("level"), F.lit(None).cast("long").alias("station_id"),
                       F.lit(None).cast("string").alias("product"),
                       F.lit(None).cast("int").alias("year"), "n_daily",
                       (F.col("n_error") + F.col("n_flagged")).alias("n_anomalies"),
                       "n_ghost", "n_future"))
    per_series = (daily.groupBy(*SERIES)
                  .agg(F.count(F.lit(1)).alias("n_daily"), F.min("date").alias("first_date"),
                       F.max("date").alias("last_date"),
                       exact_sum(_z("volume")).alias("volume"), exact_sum(_z("revenue")).alias("revenue"))
                  .select(F.lit("series").alias("level"), *SERIES,
                          F.lit(None).cast("int").alias("year"), "n_daily", "first_date",
                          "last_date", "volume", "revenue"))
    per_year = (daily.groupBy(F.year("date").alias("year"))
                .agg(F.count(F.lit(1)).alias("n_daily"))
                .select(F.lit("year").alias("level"), "year", "n_daily"))
    cols = ["level", "station_id", "product", "year", "n_daily", "n_anomalies", "n_ghost",
            "n_future", "first_date", "last_date", "volume", "revenue"]
    return (overall.unionByName(per_series, allowMissingColumns=True)
            .unionByName(per_year, allowMissingColumns=True).select(*cols))


def reporting_gaps(screened: DataFrame, clean: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Stretches of days without a usable figure, per series, from its first usable day to ``as_of``.

    ``unusable_days`` of a gap are those for which some record came, but none that could be used; for
    the others nothing came. A series has at most one row per day in the windows below.
    """
    last_day = F.lit(as_of).cast("date")
    usable = clean.select(*SERIES, "date", F.lit(1).alias("usable"))
    reported = screened.where("error IS NULL").select(*SERIES, "date", F.lit(0).alias("usable"))
    days = (usable.unionByName(reported)
            .where(F.col("date").isNotNull() & F.col("product").isNotNull() & (F.col("date") <= last_day))
            .groupBy(*SERIES, "date").agg(F.max("usable").alias("usable")))
    # Each usable day and the unusable ones after it form a run, numbered in order.
    in_order = Window.partitionBy(*SERIES).orderBy("date")
    runs = (days.withColumn("run", F.sum("usable").over(in_order)).where("run > 0")
            .groupBy(*SERIES, "run")
            .agg(F.min("date").alias("seen"), (F.count(F.lit(1)) - 1).alias("unusable_days")))
    following = F.lead("seen").over(Window.partitionBy(*SERIES).orderBy("run"))
    gaps = runs.select(*SERIES, F.date_add("seen", 1).alias("gap_start"),
                       F.coalesce(F.date_sub(following, 1), last_day).alias("gap_end"),
                       following.isNull().alias("is_open"), "unusable_days")
    return gaps.where("gap_start <= gap_end").select(
        *SERIES, "gap_start", "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).cast("long").alias("days"), "is_open", "unusable_days")
