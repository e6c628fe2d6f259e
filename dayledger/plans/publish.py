"""Publishing job: the consolidated daily table as ordered CSV and JSON files plus the anomaly
review file, written once from stored intermediate tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayledger import profile
from dayledger.operators.consolidation import consolidate, publishable
from dayledger.operators.metrics import headline_kpis
from dayledger.operators.quality import anomaly_report
from dayledger.plans import metrics
from dayledger.plans.common import daily_table, screened_records
from dayledger.plans.sql import DAILY_CTE
from dayledger.schemas import DAILY_COLUMNS, DAY_KEY, daily_schema
from dayledger.session import new_table_path
from dayledger.sources.archive import Archive
from dayledger.sources.outputs import (JSON_EXTRA, read_daily_csv, stored, write_anomalies_csv, write_daily_csv,
                                       write_daily_json)

# Columns of the published daily rows, as the JSON copy holds them.
PUBLISHED_SCHEMA = T.StructType([
    *daily_schema(),
    T.StructField("folder_ym", T.StringType()),
    T.StructField("folder_day", T.IntegerType()),
    T.StructField("mtime", T.TimestampType()),
])


def publish_daily(spark: SparkSession, screened: DataFrame, daily: DataFrame,
                  out_dir: str) -> dict[str, str]:
    """Write the daily CSV, the daily JSON lines and the anomalies CSV below ``out_dir``.

    ``daily`` must carry the winner's provenance (``keep_provenance=True``) and should be a
    stored table, so the three writers read it instead of recomputing it.
    """
    paths = {"daily_csv": f"{out_dir}/daily_csv", "daily_json": f"{out_dir}/daily_json",
             "anomalies_csv": f"{out_dir}/anomalies_csv"}
    write_daily_csv(daily, paths["daily_csv"])
    write_daily_json(daily, paths["daily_json"])
    write_anomalies_csv(anomaly_report(screened, daily), paths["anomalies_csv"])
    return paths


def write_daily_outputs(spark: SparkSession, folder: str,
                        as_of: dt.date | str = profile.DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Consolidate an archive's stored records and publish the results; returns the
    published daily rows as read back from the JSON copy."""
    out_dir = out_dir or new_table_path(spark, "daily-outputs")
    screened = stored(spark, screened_records(spark, folder, as_of), "screened-records")
    daily = stored(spark, consolidate(screened, Archive(spark, folder).products,
                                      keep_provenance=True), "daily")
    paths = publish_daily(spark, screened, daily, out_dir)
    return spark.read.schema(PUBLISHED_SCHEMA).json(paths["daily_json"])


WRITE_DAILY_OUTPUTS_SQL = f"""WITH {DAILY_CTE}
SELECT {", ".join([*DAILY_COLUMNS, *JSON_EXTRA])}
FROM daily_all"""


def kpis_from_daily_file(spark: SparkSession, folder: str,
                         as_of: dt.date | str = profile.DEFAULT_AS_OF,
                         daily_csv: str | None = None) -> DataFrame:
    """Headline KPIs of every series from a published daily file alone.

    ``daily_csv`` names the file of an earlier run; without it, the daily table is published first. The
    few columns that the KPIs compare over several periods are parsed once.
    """
    if daily_csv is None:
        daily_csv = write_daily_csv(daily_table(spark, folder, as_of), new_table_path(spark, "daily-csv"))
    clean = publishable(read_daily_csv(spark, daily_csv)).where("date IS NOT NULL")
    return headline_kpis(stored(spark, clean.select(*DAY_KEY, "volume", "revenue", "price"), "figures"))


def _same_series(name: str, sql: str) -> str:
    return f"""LEFT JOIN ({sql}) {name} ON {name}.station_id IS NOT DISTINCT FROM l.station_id
  AND {name}.product IS NOT DISTINCT FROM l.product"""


# Undated rows do not count here, so the statements of the single KPIs get one more condition.
KPIS_FROM_DAILY_FILE_SQL = f"""SELECT l.*, mtd_volume, mtd_revenue, mtd_days, ytd_volume, ytd_revenue,
  avg_daily_volume AS avg_daily_volume_30, avg_daily_revenue AS avg_daily_revenue_30,
  mom.month AS mom_month, mom.volume_pct AS mom_volume_pct, mom.revenue_pct AS mom_revenue_pct,
  yoy.month AS yoy_month, yoy.volume_pct AS yoy_volume_pct, yoy.revenue_pct AS yoy_revenue_pct,
  best.date AS best_date, best.volume AS best_volume, best.revenue AS best_revenue
FROM ({metrics.LATEST_DAY_SQL}) l
{_same_series("mtd", metrics.MONTH_TO_DATE_SQL)}
{_same_series("ytd", metrics.YEAR_TO_DATE_SQL)}
{_same_series("recent", metrics.TRAILING_AVERAGE_SQL)}
{_same_series("mom", metrics.MOM_GROWTH_SQL)}
{_same_series("yoy", metrics.YOY_GROWTH_SQL)}
{_same_series("best", metrics.BEST_DAY_SQL)}
""".replace("WHERE flags NOT LIKE '%out_of_range%'",
           "WHERE flags NOT LIKE '%out_of_range%' AND date IS NOT NULL")
