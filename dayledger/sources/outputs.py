"""Sinks: the stored tables and published files of a consolidation run.

Every writer takes a destination that must not exist yet and never replaces or removes
anything already there; runs write to fresh folders (see :func:`dayledger.session.new_table_path`)
and readers pick the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.schemas import ANOMALY_COLUMNS, DAILY_COLUMNS, daily_schema
from dayledger.session import new_table_path

# Order of published daily rows.
DAILY_ORDER = ["date", "station_id", "product"]

# Winner provenance the JSON copy of the daily table keeps beside the published columns.
JSON_EXTRA = ["folder_ym", "folder_day", "mtime"]


def write_table(df: DataFrame, path: str) -> str:
    """Store ``df`` as Parquet at a new ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    The returned frame starts from the written files, so later stages neither recompute the
    plan that made it nor depend on its lineage if an executor is lost.
    """
    return spark.read.parquet(write_table(df, new_table_path(spark, name)))


def write_daily_csv(daily: DataFrame, path: str, columns: list[str] = DAILY_COLUMNS) -> str:
    """The daily table as CSV with a header, ordered by date then series; missing values are
    left blank."""
    (daily.select(*columns).orderBy(*DAILY_ORDER)
     .write.mode("errorifexists").option("header", True).csv(path))
    return path


def write_daily_json(daily: DataFrame, path: str, columns: list[str] = DAILY_COLUMNS) -> str:
    """The daily table as JSON lines in the same order, keeping the winner's folder month,
    folder day and modification time; null fields are written out, not dropped."""
    (daily.select(*columns, *JSON_EXTRA).orderBy(*DAILY_ORDER)
     .write.mode("errorifexists").option("ignoreNullFields", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    return path


def write_anomalies_csv(anomalies: DataFrame, path: str) -> str:
    """The review file of error records and flagged days."""
    (anomalies.select(*ANOMALY_COLUMNS)
     .write.mode("errorifexists").option("header", True).csv(path))
    return path


def read_daily_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Load a published daily CSV with its declared schema (accepting a byte-order mark);
    blank flags read as ''."""
    df = (spark.read.schema(schema or daily_schema()).option("header", True)
          .option("encoding", "UTF-8").csv(path))
    return df.withColumn("flags", F.coalesce(F.col("flags"), F.lit("")))


def write_dashboard_json(doc: DataFrame, path: str) -> str:
    """The KPI document as JSON Lines (one line per series plus the combined
    headline); only aggregates are in it, never source files or provenance."""
    doc.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path
