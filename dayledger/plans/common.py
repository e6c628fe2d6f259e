"""Shared building blocks of the jobs: archive tables to records, daily and clean tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dayledger import profile
from dayledger.operators.consolidation import consolidate, publishable
from dayledger.operators.screening import assign_status, attach_stations
from dayledger.sources.archive import Archive
from dayledger.sources.outputs import stored


def station_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored records of listed files, with their station."""
    a = Archive(spark, folder)
    return attach_stations(a.stored_records, a.report_files)


def screened_records(spark: SparkSession, folder: str,
                     as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    return assign_status(station_records(spark, folder), as_of)


def daily_table(spark: SparkSession, folder: str, as_of: dt.date | str = profile.DEFAULT_AS_OF,
                keep_provenance: bool = False, reread: list[str] | None = None) -> DataFrame:
    """The consolidated daily table of an archive folder.

    It is a plan, not a stored table, so a job consolidates only the columns it uses. A job whose plan
    reads the table from several branches names the columns it needs in ``reread``: they are written to
    the shared folder once, and every branch starts from there.
    """
    daily = consolidate(screened_records(spark, folder, as_of), Archive(spark, folder).products,
                        keep_provenance=keep_provenance)
    return stored(spark, daily.select(*reread), "daily") if reread else daily


def clean_table(spark: SparkSession, folder: str, as_of: dt.date | str = profile.DEFAULT_AS_OF,
                reread: list[str] | None = None) -> DataFrame:
    """Daily rows fit for KPIs; ``reread`` as for :func:`daily_table`, without ``flags``."""
    return publishable(daily_table(spark, folder, as_of, reread=reread and [*reread, "flags"]))
