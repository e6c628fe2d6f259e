"""Ingestion bookkeeping jobs over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger import profile
from dayledger.operators import ingest as ops
from dayledger.schemas import MEASURES
from dayledger.sources.archive import Archive

# Eligible report files (shared by the file-level statements).
SCAN_CTE = """
scan AS (
  SELECT file_id, station_id, source_file,
    lower(regexp_extract(source_file, '\\.([^.]*)$', 1)) AS source_ext, size, mtime,
    CAST(size AS VARCHAR) || '-' || CAST(CAST(floor(epoch(mtime)) AS BIGINT) AS VARCHAR) AS sig,
    CASE WHEN length(seg[1]) >= 7 AND substr(seg[1], 5, 1) = '-'
         AND regexp_full_match(substr(seg[1], 1, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
         THEN substr(seg[1], 1, 7) END AS folder_ym,
    CAST(CASE WHEN len(seg) = 3 AND regexp_full_match(seg[2], '[0-9]+')
         THEN coalesce(TRY_CAST(seg[2] AS INTEGER), 0) ELSE 0 END AS INTEGER) AS folder_day
  FROM (SELECT *, string_split(replace(source_file, '\\', '/'), '/') AS seg FROM report_files)
  WHERE len(seg) IN (2, 3) AND regexp_matches(seg[1], '^[0-9]{4}-[0-9]{2}')
    AND lower(regexp_extract(source_file, '\\.([^.]*)$', 1)) IN ('xls', 'xlsx', 'ods', 'pdf')
)"""

_FILE_COLS = "file_id, station_id, source_file, source_ext, size, mtime, sig, folder_ym, folder_day"


def scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report files eligible for parsing, with signature and folder month and day."""
    return ops.scan_reports(Archive(spark, folder).report_files)


SCAN_REPORTS_SQL = f"WITH {SCAN_CTE}\nSELECT {_FILE_COLS} FROM scan"


def scope_reports(spark: SparkSession, folder: str, recent: int | None = profile.RECENT_FOLDERS,
                  months: list[str] | None = None) -> DataFrame:
    """Eligible files of each station's most recent month folders (or of listed months)."""
    return ops.scope_reports(scan_reports(spark, folder), recent, months)


SCOPE_REPORTS_SQL = f"""WITH {SCAN_CTE},
pairs AS (SELECT DISTINCT station_id, folder_ym FROM scan WHERE folder_ym IS NOT NULL),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY folder_ym DESC)
                 AS rk FROM pairs) WHERE rk <= 3
)
SELECT {_FILE_COLS} FROM scan
WHERE (station_id, folder_ym) IN (SELECT (station_id, folder_ym) FROM chosen)"""


def changed_files(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """Eligible files that are new, changed or failed last time."""
    return ops.changed_files(scan_reports(spark, folder), Archive(spark, folder).manifest, rebuild)


CHANGED_FILES_SQL = f"""WITH {SCAN_CTE},
judged AS (
  SELECT s.*, CASE WHEN m.file_id IS NULL THEN 'new' WHEN m.sig <> s.sig THEN 'changed'
    WHEN m.error IS NOT NULL THEN 'retry' END AS reason
  FROM scan s LEFT JOIN parse_manifest m ON m.file_id = s.file_id
)
SELECT {_FILE_COLS}, reason FROM judged WHERE reason IS NOT NULL"""


def prune_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries whose file disappeared, to forget on an unscoped scan."""
    a = Archive(spark, folder)
    return ops.prune_deleted(a.manifest, a.stored_records, a.report_files)


_DISTINCT_STORED = "(SELECT DISTINCT * REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in
    MEASURES) + ") FROM stored_records)"

PRUNE_DELETED_SQL = f"""WITH gone AS (
  SELECT * FROM parse_manifest m WHERE NOT EXISTS (
    SELECT 1 FROM report_files f WHERE f.file_id = m.file_id)
),
counts AS (SELECT file_id, count(*) AS n FROM {_DISTINCT_STORED} GROUP BY file_id)
SELECT g.file_id, g.source_file, g.n_records, coalesce(c.n, 0) AS n_stored
FROM gone g LEFT JOIN counts c ON c.file_id = g.file_id"""


def decode_failure_records(spark: SparkSession, folder: str) -> DataFrame:
    """Error records for files or sheets the decoders could not read."""
    a = Archive(spark, folder)
    return ops.decode_failure_records(a.decode_failures, a.report_files)


DECODE_FAILURE_RECORDS_SQL = """SELECT d.file_id, d.sheet_idx, f.source_file,
  lower(regexp_extract(f.source_file, '\\.([^.]*)$', 1)) AS source_ext, f.mtime, d.error
FROM (SELECT DISTINCT file_id, sheet_idx, error FROM decode_failures) d
JOIN report_files f ON f.file_id = d.file_id"""


def manifest_update(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest the current run leaves, taking the stored records as current."""
    a = Archive(spark, folder)
    return ops.manifest_update(scan_reports(spark, folder), a.stored_records, a.decode_failures)


MANIFEST_UPDATE_SQL = f"""WITH {SCAN_CTE},
good AS (SELECT file_id, count(*) AS n FROM {_DISTINCT_STORED} WHERE error IS NULL GROUP BY file_id),
errs AS (SELECT file_id, min(error) AS error FROM decode_failures WHERE sheet_idx IS NULL
         GROUP BY file_id)
SELECT s.file_id, s.sig, coalesce(g.n, 0) AS n_records, e.error
FROM scan s LEFT JOIN good g ON g.file_id = s.file_id LEFT JOIN errs e ON e.file_id = s.file_id"""
