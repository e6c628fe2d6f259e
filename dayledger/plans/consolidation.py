"""Consolidation jobs over an archive folder: screening, restatement resolution, flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.operators import consolidation as ops
from dayledger.plans.common import daily_table, screened_records
from dayledger.plans.sql import DAILY_CTE, SCREENED_CTE
from dayledger.schemas import DAY_KEY
from dayledger.sources.archive import Archive


def record_status(spark: SparkSession, folder: str,
                  as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """One screening status per distinct stored record."""
    return screened_records(spark, folder, as_of).select(
        "file_id", "sheet_idx", "station_id", "product", "date", "status")


RECORD_STATUS_SQL = f"""WITH {SCREENED_CTE}
SELECT file_id, sheet_idx, station_id, product, date, status FROM screened"""


def _candidates(spark: SparkSession, folder: str, as_of) -> DataFrame:
    return screened_records(spark, folder, as_of).where(F.col("status") == "candidate")


def latest_version(spark: SparkSession, folder: str,
                   as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """The winning restatement of each station, product and day."""
    return ops.latest_versions(_candidates(spark, folder, as_of)).select(
        *DAY_KEY, "file_id", "sheet_idx", "mtime", "folder_day")


LATEST_VERSION_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, date, file_id, sheet_idx, mtime, folder_day FROM winners"""


def source_agreement(spark: SparkSession, folder: str,
                     as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """Candidate count and volume spread of each day."""
    return ops.source_agreement(_candidates(spark, folder, as_of))


SOURCE_AGREEMENT_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, date, n_sources, src_spread_pct FROM judged"""


def flag_bounds(spark: SparkSession, folder: str,
                as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """Out-of-range flags of each winning day."""
    winners = ops.latest_versions(_candidates(spark, folder, as_of))
    return ops.flag_bounds(winners, Archive(spark, folder).products)


FLAG_BOUNDS_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, date, volume_out_of_range, revenue_out_of_range, price_out_of_range
FROM judged"""


def flag_price_mismatch(spark: SparkSession, folder: str,
                        as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """Implied unit price of each winning day and its disagreement with the printed price."""
    winners = ops.latest_versions(_candidates(spark, folder, as_of))
    return ops.flag_price_mismatch(winners)


FLAG_PRICE_MISMATCH_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, date, implied_price, implied_price_mismatch FROM judged"""


def consolidate_stored_records(spark: SparkSession, folder: str,
                               as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """The daily table: one row per station, product and date, flagged rows included.

    The table is written to the shared folder and returned from there, so the KPI and check
    jobs that follow start from stored rows.
    """
    return daily_table(spark, folder, as_of)


CONSOLIDATE_STORED_RECORDS_SQL = f"""WITH {DAILY_CTE}
SELECT * FROM daily"""


def publishable_daily(spark: SparkSession, folder: str,
                      as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """Daily rows without any out-of-range flag."""
    return ops.publishable(daily_table(spark, folder, as_of)).select(
        *DAY_KEY, "volume", "revenue", "price", "flags")


PUBLISHABLE_DAILY_SQL = f"""WITH {DAILY_CTE}
SELECT station_id, product, date, volume, revenue, price, flags FROM daily
WHERE flags NOT LIKE '%out_of_range%'"""

def restatement_history(spark: SparkSession, folder: str,
                        as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """Every candidate version of each station, product and day, oldest first, with its
    change against the previous version; the last version is the winner."""
    return ops.restatement_history(_candidates(spark, folder, as_of))


RESTATEMENT_HISTORY_SQL = f"""WITH {SCREENED_CTE},
c AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, product, date
      ORDER BY mtime DESC, folder_day DESC, source_file ASC, sheet_idx ASC NULLS FIRST) AS rk,
    lead(volume) OVER (PARTITION BY station_id, product, date
      ORDER BY mtime DESC, folder_day DESC, source_file ASC, sheet_idx ASC NULLS FIRST) AS pv,
    lead(revenue) OVER (PARTITION BY station_id, product, date
      ORDER BY mtime DESC, folder_day DESC, source_file ASC, sheet_idx ASC NULLS FIRST) AS pr,
    count(*) OVER (PARTITION BY station_id, product, date) AS n
  FROM screened WHERE status = 'candidate'
)
SELECT station_id, product, date, CAST(n - rk + 1 AS INTEGER) AS version, file_id, sheet_idx,
  source_file, mtime, folder_day, volume, revenue, volume - pv AS volume_change,
  revenue - pr AS revenue_change, rk = 1 AS is_winner
FROM c"""
