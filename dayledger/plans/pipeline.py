"""End-to-end jobs: extraction from decoded reports, full rebuild, incremental refresh with an
upserted record store, and the published KPI document.

Every job writes its durable results (record store, manifest, daily table, published files)
as new tables below the shared folder and returns a frame read from what it wrote, so a lost
executor never forces a recomputation from the raw reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.operators import extraction as ops
from dayledger.operators.consolidation import consolidate, publishable
from dayledger.operators.dashboard import dashboard_document
from dayledger.operators.ingest import (changed_files, distinct_stored, refresh_actions, refresh_report,
                                        scan_reports, scope_reports)
from dayledger.operators.ledger import DayLedger, RecordStore
from dayledger.operators.screening import assign_status, attach_stations
from dayledger.plans.documents import DOCUMENT_RECORDS_SQL
from dayledger.plans.ingest import _DISTINCT_STORED, CHANGED_FILES_SQL, SCAN_CTE
from dayledger.plans.publish import publish_daily
from dayledger.plans.sheets import SHEET_RECORDS_SQL
from dayledger.schemas import DAILY_COLUMNS
from dayledger.session import new_table_path
from dayledger.sources.archive import Archive, table_path
from dayledger.sources.outputs import stored, write_dashboard_json, write_table


def default_stamp(as_of: dt.date | str) -> str:
    """The publication stamp of a run as of a day: that day at 00:00."""
    return f"{as_of} 00:00"


def extract_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every eligible report file: sheet and document records plus error records
    for decoder failures, with file provenance, in the stored-record layout."""
    a = Archive(spark, folder)
    return ops.extract_reports(scan_reports(a.report_files), a.sheet_cells, a.document_pages,
                               a.decode_failures)


def _consolidate_and_publish(spark: SparkSession, a: Archive, records: DataFrame, as_of,
                             out_dir: str) -> DataFrame:
    screened = stored(spark, assign_status(attach_stations(records, a.report_files), as_of),
                      "screened-records")
    daily = stored(spark, consolidate(screened, a.products, keep_provenance=True), "daily")
    publish_daily(spark, screened, daily, out_dir)
    return daily


def rebuild_daily_from_reports(spark: SparkSession, folder: str,
                               as_of: dt.date | str = profile.DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """Full rebuild: list every report tree, extract all reports, store the records,
    consolidate and publish; returns the daily table."""
    a = Archive(spark, folder)
    out_dir = out_dir or new_table_path(spark, "rebuild")
    files = scan_reports(a.report_files)
    records = stored(spark, ops.extract_reports(files, a.sheet_cells, a.document_pages,
                                                a.decode_failures), "records")
    daily = _consolidate_and_publish(spark, a, records, as_of, out_dir)
    return daily.select(*DAILY_COLUMNS)


def _refresh_store(spark: SparkSession, a: Archive, store: RecordStore, files: DataFrame, gone: DataFrame,
                   rebuild: bool, parsed_at) -> tuple[DataFrame, DataFrame]:
    """Extract the changed files among ``files`` into the store; gives the new records and those let go."""
    changed = stored(spark, changed_files(files, store.current_manifest(), rebuild), "changed-files")
    fresh = stored(spark, ops.extract_reports(changed, a.sheet_cells, a.document_pages,
                                              a.decode_failures), "fresh-records")
    return fresh, store.replace_files(changed, gone, fresh, parsed_at)


def upsert_file_records(spark: SparkSession, folder: str, rebuild: bool = False,
                        parsed_at: str = "2026-07-02 01:30:00", state: str | None = None) -> DataFrame:
    """Re-extract new, changed and previously failed files, replace all their stored records and keep the
    manifest in step; returns the records of all files.

    ``state`` is the folder of a record store from an earlier run, of which only the buckets of changed files are
    written. Without it, a new store is made from the archive's stored records.
    """
    a = Archive(spark, folder)
    store = RecordStore(spark, state or new_table_path(spark, "record-store"), a.stored_records, a.manifest)
    files = scan_reports(a.report_files)
    _refresh_store(spark, a, store, files, files.limit(0), rebuild, parsed_at)
    return store.records.read()


def build_dashboard_document(spark: SparkSession, folder: str,
                             as_of: dt.date | str = profile.DEFAULT_AS_OF,
                             generated_at: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Consolidate the stored records and build the published KPI document (one row per
    series plus the combined headline), written as JSON; returns the stored document."""
    a = Archive(spark, folder)
    screened = assign_status(attach_stations(a.stored_records, a.report_files), as_of)
    return _dashboard(spark, a, screened, as_of, generated_at, out_dir)


def _dashboard(spark: SparkSession, a: Archive, screened: DataFrame, as_of, generated_at,
               out_dir) -> DataFrame:
    return _daily_dashboard(spark, a, consolidate(screened, a.products), as_of, generated_at, out_dir)


def _daily_dashboard(spark: SparkSession, a: Archive, daily: DataFrame, as_of, generated_at,
                     out_dir) -> DataFrame:
    clean = stored(spark, publishable(daily), "clean-daily")
    doc = stored(spark, dashboard_document(clean, a.products,
                                           generated_at or default_stamp(as_of)), "dashboard")
    write_dashboard_json(doc.orderBy(F.col("position").asc_nulls_last(), "station_id"),
                         out_dir or new_table_path(spark, "dashboard-json"))
    return doc


def incremental_refresh(spark: SparkSession, folder: str,
                        as_of: dt.date | str = profile.DEFAULT_AS_OF,
                        recent: int = profile.RECENT_FOLDERS, generated_at: str | None = None,
                        out_dir: str | None = None, state: str | None = None) -> DataFrame:
    """Nightly refresh: rescan the most recent month folders of each station, re-extract new or changed files,
    forget deleted ones, bring the daily table up to date and rebuild the KPI document, which is returned.

    ``state`` is the folder that an earlier run kept its records and daily table in. From the second run on, only
    days with records of changed or deleted files are consolidated again.
    """
    a = Archive(spark, folder)
    state = state or new_table_path(spark, "nightly-state")
    store = RecordStore(spark, f"{state}/store", a.stored_records, a.manifest)
    ledger = DayLedger(spark, f"{state}/ledger", store.records.schema)
    files = scan_reports(a.report_files)
    gone = stored(spark, store.current_manifest().join(files, "file_id", "left_anti").select("file_id"), "gone-files")
    fresh, replaced = _refresh_store(spark, a, store, scope_reports(files, recent), gone, False, f"{as_of} 01:30:00")
    if ledger.daily.version() is None:
        ledger.update(store.records.read(), None, a.report_files, a.products)
    else:
        ledger.update(fresh, replaced, a.report_files, a.products)
    return _daily_dashboard(spark, a, ledger.current(as_of), as_of, generated_at, out_dir)


def refresh_record_store(spark: SparkSession, folder: str, state: str | None = None,
                         out_dir: str | None = None, rebuild: bool = False,
                         parsed_at: str = "2026-07-02 01:30:00") -> DataFrame:
    """Default run over the whole report tree: extract new and changed files, forget deleted ones, keep
    the rest; returns what happened to each file.

    The new ``stored_records`` and ``parse_manifest`` go to the new folder ``out_dir``, which the next run
    takes as ``state``; the first run finds both in ``folder``. If every file is kept, nothing is written
    and the previous state stays in force.
    """
    a, previous = Archive(spark, folder), Archive(spark, state or folder)
    actions = refresh_actions(scan_reports(a.report_files), previous.manifest, rebuild)
    if actions.where("action != 'kept'").isEmpty():
        return refresh_report(actions, previous.stored_records, a.decode_failures)
    out_dir = out_dir or new_table_path(spark, "record-store")
    actions = stored(spark, actions, "refresh-actions")
    extract = actions.where(~F.col("action").isin("kept", "forgotten"))
    gone = actions.where("action = 'forgotten'")
    fresh = stored(spark, ops.extract_reports(extract, a.sheet_cells, a.document_pages, a.decode_failures),
                   "fresh-records")
    store = ops.upsert_file_records(previous.stored_records, extract.unionByName(gone), fresh)
    manifest = ops.manifest_after(previous.manifest.join(gone, "file_id", "left_anti"), extract, fresh,
                                  parsed_at)
    write_table(manifest, table_path(out_dir, "parse_manifest"))
    written = write_table(store, table_path(out_dir, "stored_records"))
    return refresh_report(actions, spark.read.parquet(written), a.decode_failures)


_FRESH_CTE = f"""
fresh AS (
  SELECT file_id, sheet_idx, date, product, volume, revenue, price FROM ({SHEET_RECORDS_SQL})
  UNION ALL
  SELECT file_id, CAST(NULL AS INTEGER), date, product, volume, revenue, price
  FROM ({DOCUMENT_RECORDS_SQL})
)"""

REFRESH_RECORD_STORE_SQL = f"""WITH {SCAN_CTE},{_FRESH_CTE},
actions AS (
  SELECT coalesce(s.file_id, m.file_id) AS file_id, s.sig,
    coalesce(c.reason, CASE WHEN s.file_id IS NULL THEN 'forgotten' ELSE 'kept' END) AS action
  FROM scan s FULL JOIN parse_manifest m ON m.file_id = s.file_id
  LEFT JOIN ({CHANGED_FILES_SQL}) c ON c.file_id = s.file_id
)
SELECT file_id, action, sig, CASE action
    WHEN 'forgotten' THEN 0
    WHEN 'kept' THEN (SELECT count(*) FROM {_DISTINCT_STORED} r
                      WHERE r.error IS NULL AND r.file_id = a.file_id)
    ELSE (SELECT count(*) FROM fresh r WHERE r.file_id = a.file_id) END AS n_records,
  CASE WHEN action NOT IN ('kept', 'forgotten') THEN
    (SELECT min(error) FROM decode_failures d WHERE d.sheet_idx IS NULL AND d.file_id = a.file_id)
  END AS error
FROM actions a"""


def reextraction_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a full rebuild with the present extraction rules would change in the stored records of files
    that are still as they were when parsed."""
    a = Archive(spark, folder)
    files = scan_reports(a.report_files)
    files = files.join(changed_files(files, a.manifest), "file_id", "left_anti")
    old = distinct_stored(ops.restrict_to(a.stored_records, files).where("error IS NULL"))
    fresh = ops.extract_reports(files, a.sheet_cells, a.document_pages, a.decode_failures)
    changes = ops.changed_records(old, fresh.where("error IS NULL"))
    named = changes.join(files.select("file_id", "source_file"), "file_id")
    return named.select("file_id", "sheet_idx", "source_file", "change",
                        *[c for c in changes.columns if c.endswith(("_stored", "_fresh"))])


def _differs(c: str) -> str:
    return (f"NOT coalesce(abs(s.{c} - f.{c}) < 0.0005, s.{c} IS NULL AND f.{c} IS NULL)")


REEXTRACTION_CHANGES_SQL = f"""WITH {SCAN_CTE},{_FRESH_CTE},
same AS (
  SELECT file_id, source_file FROM scan
  WHERE file_id NOT IN (SELECT file_id FROM ({CHANGED_FILES_SQL}))
),
s AS (SELECT * FROM {_DISTINCT_STORED} WHERE error IS NULL AND file_id IN (SELECT file_id FROM same)),
f AS (SELECT * FROM fresh WHERE file_id IN (SELECT file_id FROM same)),
pairs AS (
  SELECT coalesce(s.file_id, f.file_id) AS file_id, coalesce(s.sheet_idx, f.sheet_idx) AS sheet_idx,
    CASE WHEN f.file_id IS NULL THEN 'lost' WHEN s.file_id IS NULL THEN 'gained'
      WHEN s.date IS DISTINCT FROM f.date OR s.product IS DISTINCT FROM f.product
        OR {_differs("volume")} OR {_differs("revenue")} OR {_differs("price")} THEN 'altered' END AS change,
    s.date AS date_stored, f.date AS date_fresh, s.product AS product_stored, f.product AS product_fresh,
    s.volume AS volume_stored, f.volume AS volume_fresh, s.revenue AS revenue_stored,
    f.revenue AS revenue_fresh, s.price AS price_stored, f.price AS price_fresh
  FROM s FULL JOIN f ON f.file_id = s.file_id AND coalesce(f.sheet_idx, -1) = coalesce(s.sheet_idx, -1)
)
SELECT p.file_id, sheet_idx, source_file, p.* EXCLUDE (file_id, sheet_idx)
FROM pairs p JOIN same ON same.file_id = p.file_id WHERE change IS NOT NULL"""
