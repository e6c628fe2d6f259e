"""Screening of stored records before consolidation.

Every stored record receives exactly one status, first hit wins:

``error``      the extractor reported an error for the file or sheet
``empty``      volume and revenue are each 0 or missing (an unfilled day)
``future``     dated after the as-of day (a pre-filled projection)
``ghost``      dated outside its folder month, widened by the grace days
``candidate``  everything else; candidates compete in consolidation
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.calendar import month_start
from dayledger.schemas import MEASURES, RECORD_COLUMNS

STATUSES = ["error", "empty", "future", "ghost", "candidate"]


def attach_stations(stored: DataFrame, report_files: DataFrame) -> DataFrame:
    """Stored records of listed files, each with its station, NaN read as null, copies once.

    The join is on ``file_id``; the duplicate removal clusters on every column including
    ``file_id``, so a shuffle join's partitioning is reused instead of shuffling again.
    """
    files = report_files.select("file_id", "station_id")
    cleaned = stored.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in MEASURES else F.col(c)
          for c in RECORD_COLUMNS])
    joined = cleaned.join(files, "file_id", "inner")
    return joined.select("file_id", "sheet_idx", "station_id",
                         *[c for c in RECORD_COLUMNS if c not in ("file_id", "sheet_idx")]
                         ).distinct()


def status_column(as_of: dt.date | str = profile.DEFAULT_AS_OF,
                  grace_before: int = profile.GRACE_BEFORE_DAYS,
                  grace_after: int = profile.GRACE_AFTER_DAYS) -> F.Column:
    """Screening status of a record row (see module docstring)."""
    as_of_col = F.lit(as_of).cast("date")
    folder_start = month_start(F.col("folder_ym"))
    off_window = (F.col("date") < F.date_sub(folder_start, grace_before)) | \
                 (F.col("date") > F.date_add(F.last_day(folder_start), grace_after))
    empty = (F.coalesce(F.col("volume"), F.lit(0.0)) == 0) & \
            (F.coalesce(F.col("revenue"), F.lit(0.0)) == 0)
    return (F.when(F.col("error").isNotNull(), "error")
             .when(empty, "empty")
             .when(F.col("date") > as_of_col, "future")
             .when(folder_start.isNotNull() & F.coalesce(off_window, F.lit(False)), "ghost")
             .otherwise("candidate"))


def assign_status(records: DataFrame, as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """Add the ``status`` column to records."""
    return records.withColumn("status", status_column(as_of))


def route_errors(screened: DataFrame) -> DataFrame:
    """File- and record-level extractor errors, with the file they belong to; good records of
    the same file carry on as candidates."""
    return (screened.where(F.col("status") == "error")
            .select("file_id", "sheet_idx", "source_file", "error"))


def drop_empty_days(screened: DataFrame) -> DataFrame:
    """Records left after dropping unfilled days (volume and revenue each 0 or missing)."""
    return screened.where(F.col("status") != "empty")


def split_future(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pre-filled records dated after the as-of day, and all others."""
    future = F.col("status") == "future"
    return screened.where(future), screened.where(~future)


def split_off_window(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records dated outside their folder month plus the grace days (ghosts), and all others."""
    ghost = F.col("status") == "ghost"
    return screened.where(ghost), screened.where(~ghost)
