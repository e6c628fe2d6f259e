"""Data-quality and audit jobs over an archive folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dayledger import profile
from dayledger.operators import ingest, quality as q
from dayledger.operators.consolidation import consolidate, publishable
from dayledger.plans.common import daily_table, screened_records, station_records
from dayledger.plans.ingest import SCAN_CTE, _DISTINCT_STORED
from dayledger.plans.sql import DAILY_CTE, SCREENED_CTE
from dayledger.sources.archive import Archive
from dayledger.sources.outputs import stored

AS_OF = profile.DEFAULT_AS_OF

_PAY_SUM = " + ".join(f"coalesce(pay_{m}_vol, 0)" for m in
                      ["efectivo", "tarjeta", "tarjeta_marti", "bonogas", "credito", "prepago",
                       "tickets", "otros"])


def check_payment_totals(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Days whose payment-method volumes do not add up to the total volume."""
    return q.check_payment_totals(daily_table(spark, folder, as_of))


CHECK_PAYMENT_TOTALS_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product,
  count(*) FILTER (WHERE volume > 0 AND ({_PAY_SUM}) > 0) AS checked,
  count(*) FILTER (WHERE volume > 0 AND ({_PAY_SUM}) > 0
                   AND abs(({_PAY_SUM}) - volume) / volume > 0.02) AS failing
FROM daily GROUP BY station_id, product"""


def check_implied_price(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Days whose revenue over volume is far from the printed price."""
    return q.check_implied_price(daily_table(spark, folder, as_of))


CHECK_IMPLIED_PRICE_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product,
  count(*) FILTER (WHERE price > 0 AND volume > 0 AND revenue IS NOT NULL) AS checked,
  count(*) FILTER (WHERE price > 0 AND volume > 0 AND revenue IS NOT NULL
                   AND abs(revenue / volume - price) / price > 0.15) AS failing
FROM daily GROUP BY station_id, product"""


def check_inventory(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Days whose inventory-control sales agree with the reported volume."""
    return q.check_inventory(daily_table(spark, folder, as_of))


CHECK_INVENTORY_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product,
  count(*) FILTER (WHERE inv_ventas IS NOT NULL AND volume > 0) AS checked,
  count(*) FILTER (WHERE inv_ventas IS NOT NULL AND volume > 0
                   AND abs(inv_ventas - volume) / volume <= 0.10) AS within
FROM daily GROUP BY station_id, product"""


def validation_report(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Consistency summary of the daily table per series plus an overall row."""
    return q.validation_report(daily_table(spark, folder, as_of))


_VALIDATION_AGGS = f"""count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  count(*) FILTER (WHERE flags <> '') AS flagged,
  count(*) FILTER (WHERE volume > 0 AND ({_PAY_SUM}) > 0
                   AND abs(({_PAY_SUM}) - volume) / volume > 0.02) AS payment_issues"""

VALIDATION_REPORT_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, {_VALIDATION_AGGS} FROM daily GROUP BY station_id, product
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), {_VALIDATION_AGGS} FROM daily"""


def thin_months(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Series-months with fewer than ten reported days."""
    return q.thin_months(daily_table(spark, folder, as_of))


THIN_MONTHS_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, strftime(date, '%Y-%m') AS month, count(DISTINCT date) AS days
FROM daily GROUP BY ALL HAVING count(DISTINCT date) < 10"""


def _coverage(spark: SparkSession, folder: str, as_of) -> DataFrame:
    a = Archive(spark, folder)
    return q.monthly_coverage(daily_table(spark, folder, as_of), a.manifest, a.report_files)


def monthly_coverage(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per series and month: volume, day coverage, volume per day, folder files and errors."""
    return _coverage(spark, folder, as_of)


COVERAGE_CTE = DAILY_CTE + """,
months AS (
  SELECT station_id, product, strftime(date, '%Y-%m') AS month,
    CAST(sum(CAST(coalesce(volume, 0) AS DECIMAL(38,10))) AS DOUBLE) AS volume, count(DISTINCT date) AS days
  FROM daily GROUP BY ALL
),
folder_files AS (
  SELECT f.station_id, substr(m.source_file, 1, 7) AS month, count(*) AS files,
    count(m.error) AS errors
  FROM parse_manifest m JOIN report_files f ON f.file_id = m.file_id GROUP BY ALL
),
coverage AS (
  SELECT mo.station_id, mo.product, mo.month, mo.volume, mo.days,
    CAST(day(last_day(TRY_CAST(mo.month || '-01' AS DATE))) AS INTEGER) AS cal_days,
    mo.days / nullif(day(last_day(TRY_CAST(mo.month || '-01' AS DATE))), 0) AS coverage,
    mo.volume / nullif(mo.days, 0) AS vol_per_day,
    coalesce(ff.files, 0) AS files, coalesce(ff.errors, 0) AS errors,
    CAST(sum(CAST(mo.volume AS DECIMAL(38,10))) OVER (PARTITION BY mo.station_id, mo.product)
      AS DOUBLE) / nullif(sum(mo.days) OVER (PARTITION BY mo.station_id, mo.product), 0) AS baseline
  FROM months mo LEFT JOIN folder_files ff
    ON ff.station_id = mo.station_id AND ff.month IS NOT DISTINCT FROM mo.month
)"""

MONTHLY_COVERAGE_SQL = f"WITH {COVERAGE_CTE}\nSELECT * FROM coverage"


def low_volume_months(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Lowest-volume months of each series, ties included, plus thinly covered months."""
    return q.low_volume_months(_coverage(spark, folder, as_of))


LOW_CTE = COVERAGE_CTE + """,
low AS (
  SELECT *, CAST(rank() OVER (PARTITION BY station_id, product ORDER BY volume) AS INTEGER)
    AS volume_rank,
    min(month) OVER (PARTITION BY station_id, product) AS first_m,
    max(month) OVER (PARTITION BY station_id, product) AS last_m
  FROM coverage
)"""

LOW_VOLUME_MONTHS_SQL = f"""WITH {LOW_CTE}
SELECT station_id, product, month, volume, days, coverage, volume_rank FROM low
WHERE volume_rank <= 10 OR coverage < 0.5"""


def diagnose_low_months(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Notes explaining each low-volume month."""
    return q.diagnose_low_months(_coverage(spark, folder, as_of))


DIAGNOSE_LOW_MONTHS_SQL = f"""WITH {LOW_CTE}
SELECT station_id, product, month, concat_ws('; ',
    CASE WHEN month = first_m THEN 'first month of series'
         WHEN month = last_m THEN 'last month of series' END,
    CASE WHEN errors > 0 THEN CAST(errors AS VARCHAR) || ' parse errors' END,
    CASE WHEN vol_per_day < baseline / 2 AND days >= 10 THEN 'low daily average' END,
    CASE WHEN days < cal_days / 2 THEN 'few days' END,
    CASE WHEN files = 0 THEN 'no files' END) AS notes
FROM low WHERE volume_rank <= 10 OR coverage < 0.5"""


def file_yield(spark: SparkSession, folder: str, months: list[str] | None = None) -> DataFrame:
    """Per file and product: records, positive-volume records and date span, before screening."""
    a = Archive(spark, folder)
    files = ingest.scan_reports(a.report_files)
    return q.file_yield(files, ingest.distinct_stored(a.stored_records), a.decode_failures, months)


FILE_YIELD_SQL = f"""WITH {SCAN_CTE},
good AS (
  SELECT file_id, product, count(*) AS records, count(*) FILTER (WHERE volume > 0) AS positive,
    min(date) AS first_date, max(date) AS last_date
  FROM {_DISTINCT_STORED} WHERE error IS NULL GROUP BY file_id, product
),
errs AS (SELECT file_id, min(error) AS error FROM decode_failures WHERE sheet_idx IS NULL
         GROUP BY file_id)
SELECT s.file_id, s.source_file, g.product, coalesce(g.records, 0) AS records,
  coalesce(g.positive, 0) AS positive, g.first_date, g.last_date, e.error
FROM scan s LEFT JOIN good g ON g.file_id = s.file_id LEFT JOIN errs e ON e.file_id = s.file_id"""


def file_month_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, records by the month of their own business date."""
    return q.file_month_histogram(station_records(spark, folder))


FILE_MONTH_HISTOGRAM_SQL = f"""WITH {SCREENED_CTE}
SELECT file_id, min(source_file) AS source_file, min(folder_ym) AS folder_ym,
  strftime(date, '%Y-%m') AS month, count(*) AS records
FROM records WHERE error IS NULL AND date IS NOT NULL
GROUP BY file_id, strftime(date, '%Y-%m')"""


def audit_sample(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """One daily row per series and year for manual audit."""
    return q.audit_sample(daily_table(spark, folder, as_of))


AUDIT_SAMPLE_CTE = DAILY_CTE + """,
sample AS (
  SELECT station_id, product, CAST(year(date) AS INTEGER) AS year, date, volume, revenue,
    flags, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, product, year(date)
          ORDER BY flags <> '', abs(day(date) - 15), date) AS pick
        FROM daily WHERE volume > 0)
  WHERE pick = 1
)"""

AUDIT_SAMPLE_SQL = f"WITH {AUDIT_SAMPLE_CTE}\nSELECT * FROM sample"


def audit_flagged_sample(spark: SparkSession, folder: str, n: int = 2,
                         as_of: dt.date | str = AS_OF) -> DataFrame:
    """The audit sample plus the first flagged positive-volume days."""
    return q.audit_flagged_sample(daily_table(spark, folder, as_of), n)


AUDIT_FLAGGED_SAMPLE_SQL = f"""WITH {AUDIT_SAMPLE_CTE}
SELECT 'sample' AS kind, station_id, product, date, volume, revenue, flags, source_file
FROM sample
UNION ALL
SELECT * FROM (
  SELECT 'flagged', station_id, product, date, volume, revenue, flags, source_file
  FROM daily WHERE volume > 0 AND flags <> '' ORDER BY date, station_id, product LIMIT 2)"""


def _screened_and_daily(spark: SparkSession, folder: str, as_of):
    """Screened records and the daily table made from them, both stored, so jobs that read
    both consolidate once."""
    screened = stored(spark, screened_records(spark, folder, as_of), "screened-records")
    return screened, stored(spark, consolidate(screened, Archive(spark, folder).products),
                            "daily")


def anomaly_report(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every error record plus every flagged daily row, written to the shared folder as the
    review table and returned from there."""
    screened, daily = _screened_and_daily(spark, folder, as_of)
    return stored(spark, q.anomaly_report(screened, daily), "anomalies")


ANOMALY_REPORT_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, date, volume, revenue, price, flags, n_sources, src_spread_pct,
  source_file, CAST(NULL AS VARCHAR) AS error
FROM daily WHERE flags <> ''
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, '', NULL, NULL, source_file, error
FROM screened WHERE status = 'error'"""


def run_summary(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Counts of a consolidation run overall, per series and per year."""
    screened, daily = _screened_and_daily(spark, folder, as_of)
    return q.run_summary(screened, daily)


RUN_SUMMARY_SQL = f"""WITH {DAILY_CTE}
SELECT 'all' AS level, CAST(NULL AS BIGINT) AS station_id, CAST(NULL AS VARCHAR) AS product,
  CAST(NULL AS INTEGER) AS year, (SELECT count(*) FROM daily) AS n_daily,
  (SELECT count(*) FROM screened WHERE status = 'error')
    + (SELECT count(*) FROM daily WHERE flags <> '') AS n_anomalies,
  (SELECT count(*) FROM screened WHERE status = 'ghost') AS n_ghost,
  (SELECT count(*) FROM screened WHERE status = 'future') AS n_future,
  CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date,
  CAST(NULL AS DOUBLE) AS volume, CAST(NULL AS DOUBLE) AS revenue
UNION ALL
SELECT 'series', station_id, product, NULL, count(*), NULL, NULL, NULL, min(date), max(date),
  CAST(sum(CAST(coalesce(volume, 0) AS DECIMAL(38,10))) AS DOUBLE), CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(38,10))) AS DOUBLE)
FROM daily GROUP BY station_id, product
UNION ALL
SELECT 'year', NULL, NULL, CAST(year(date) AS INTEGER), count(*), NULL, NULL, NULL, NULL, NULL,
  NULL, NULL
FROM daily GROUP BY year(date)"""


def reporting_gaps(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Days without usable figures per series, so that stations can be asked for the missing reports."""
    clean = publishable(daily_table(spark, folder, as_of))
    return q.reporting_gaps(screened_records(spark, folder, as_of), clean, as_of)


REPORTING_GAPS_SQL = f"""WITH {DAILY_CTE},
usable AS (
  SELECT station_id, product, date,
    lead(date) OVER (PARTITION BY station_id, product ORDER BY date) AS following
  FROM daily WHERE flags NOT LIKE '%out_of_range%' AND date IS NOT NULL AND product IS NOT NULL
),
gaps AS (
  SELECT station_id, product, date + 1 AS gap_start,
    coalesce(following - 1, DATE '2026-07-01') AS gap_end, following IS NULL AS is_open
  FROM usable
)
SELECT g.station_id, g.product, g.gap_start, g.gap_end,
  CAST(g.gap_end - g.gap_start + 1 AS BIGINT) AS days, g.is_open,
  (SELECT count(DISTINCT s.date) FROM screened s
   WHERE s.error IS NULL AND s.station_id = g.station_id AND s.product = g.product
     AND s.date BETWEEN g.gap_start AND g.gap_end) AS unusable_days
FROM gaps g WHERE g.gap_start <= g.gap_end"""
