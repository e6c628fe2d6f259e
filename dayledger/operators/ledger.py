"""State that incremental runs keep: the record store by file, and the records and daily table by day.

:class:`RecordStore` replaces the records of changed files and touches only the buckets these files are in.
:class:`DayLedger` keeps the same records in order of their day, so the history of a changed day is at hand, and
consolidates only days whose records changed. Both give what a run over everything would give.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.operators.consolidation import consolidate
from dayledger.operators.extraction import manifest_after, restrict_to, upsert_file_records
from dayledger.operators.ingest import distinct_stored
from dayledger.operators.joins import null_safe_join
from dayledger.operators.screening import assign_status, attach_stations
from dayledger.schemas import RECORD_COLUMNS, daily_schema
from dayledger.sources.buckets import BucketTable

FILE_BUCKETS = 64
DAYS_PER_BUCKET = 28
# Rows without a date; the number is far from that of any day's bucket.
UNDATED = -(1 << 20)
# Records are consolidated whatever their date; days after the as-of day are left out when reading.
NO_AS_OF = "9999-12-31"


class RecordStore:
    """Records and manifest of all report files, both in buckets by file."""

    def __init__(self, spark: SparkSession, path: str, records: DataFrame, manifest: DataFrame):
        """``records`` and ``manifest`` are the state before the store's first version."""
        bucket = F.pmod(F.xxhash64("file_id"), F.lit(FILE_BUCKETS).cast("long")).cast("int")
        self.first_records, self.first_manifest = records.select(*RECORD_COLUMNS), manifest
        self.records = BucketTable(spark, f"{path}/records", self.first_records.schema, bucket)
        self.manifest = BucketTable(spark, f"{path}/manifest", manifest.schema, bucket)

    def current_manifest(self) -> DataFrame:
        return self.first_manifest if self.manifest.version() is None else self.manifest.read()

    def replace_files(self, changed: DataFrame, gone: DataFrame, fresh: DataFrame, parsed_at) -> DataFrame:
        """Store ``fresh`` in place of all records of the ``changed`` files, forget the files that are ``gone``, and
        keep the manifest in step. Gives the records that were let go."""
        touched = changed.select("file_id").unionByName(gone.select("file_id"))
        if self.records.version() is None:
            buckets, records, manifest = None, self.first_records, self.first_manifest
        else:
            buckets = self.records.buckets_of(touched)
            records, manifest = self.records.read(buckets), self.manifest.read(buckets)
        if buckets != []:
            self.records.commit(upsert_file_records(distinct_stored(records), touched, fresh), buckets)
            left = manifest.join(gone.select("file_id"), "file_id", "left_anti")
            self.manifest.commit(manifest_after(left, changed, fresh, parsed_at), buckets)
        return restrict_to(records, touched)


class DayLedger:
    """Records in buckets of consecutive days, and the daily table that they give."""

    def __init__(self, spark: SparkSession, path: str, record_schema):
        day = F.coalesce(F.floor(F.unix_date("date") / DAYS_PER_BUCKET).cast("int"), F.lit(UNDATED))
        self.records = BucketTable(spark, f"{path}/records", record_schema, day)
        self.daily = BucketTable(spark, f"{path}/daily", daily_schema(), day)

    def update(self, arrived: DataFrame, gone: DataFrame | None, report_files: DataFrame, products: DataFrame,
               version: int | None = None) -> int:
        """Take in ``arrived`` records, let go of those of the same files as ``gone``, and consolidate the days of
        both again. Only their buckets are read and written. Repeating a ``version`` changes nothing."""
        days = arrived.select("date")
        if gone is None:
            buckets = self.records.buckets_of(days)
            version = self.records.commit(arrived, (), version)
        else:
            days = days.unionByName(gone.select("date"))
            buckets = self.records.buckets_of(days)
            files = gone.select("file_id").distinct()
            kept = self.records.read(buckets).join(files, "file_id", "left_anti")
            version = self.records.commit(kept.unionByName(arrived.select(*kept.columns)), buckets, version)
        days = days.distinct()
        history = null_safe_join(self.records.read(buckets, version), days, ["date"], "left_semi")
        fresh = consolidate(assign_status(attach_stations(history, report_files), NO_AS_OF), products)
        others = null_safe_join(self.daily.read(buckets), days, ["date"], "left_anti")
        return self.daily.commit(others.unionByName(fresh.select(*others.columns)), buckets, version)

    def current(self, as_of: dt.date | str = profile.DEFAULT_AS_OF, version: int | None = None) -> DataFrame:
        """The daily table as of a day."""
        later = F.col("date") > F.lit(as_of).cast("date")
        return self.daily.read(version=version).where(~F.coalesce(later, F.lit(False)))
