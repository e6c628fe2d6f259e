"""File metadata, eligibility, scope and change detection on a made-up file listing."""

import datetime as dt

from dayledger.operators.ingest import changed_files, file_metadata, scan_reports, scope_reports

T = dt.datetime(2026, 6, 1, 8, 30, 15)
FILES = [
    (1, 1, "2026-06/02/cierre.XLSX", 100), (2, 1, "2026-06\\03\\cierre.ods", 10),
    (3, 1, "2026-05/cierre (2).xls", 5), (4, 1, "2026-04/02/x/deep.xlsx", 5),
    (5, 1, "_borradores/2026-06/a.xlsx", 5), (6, 1, "2024-13/01/a.pdf", 5),
    (7, 1, "2026-06/02/foto.jpg", 5), (8, 1, "2026-03/01/old.pdf", 5),
    (9, 2, "2026-01/05/a.pdf", 5), (10, 1, "2026-06/2b/a.pdf", 5),
]


def listing(spark):
    return spark.createDataFrame([(f, s, p, n, T) for f, s, p, n in FILES],
                                 "file_id long, station_id long, source_file string, size long, "
                                 "mtime timestamp")


def test_metadata_and_eligibility(spark):
    meta = {r.file_id: r for r in file_metadata(listing(spark)).collect()}
    assert (meta[1].source_ext, meta[1].folder_ym, meta[1].folder_day) == ("xlsx", "2026-06", 2)
    assert (meta[2].folder_ym, meta[2].folder_day) == ("2026-06", 3)
    assert (meta[3].folder_ym, meta[3].folder_day) == ("2026-05", 0)
    assert meta[6].folder_ym is None and meta[10].folder_day == 0
    assert meta[1].sig == f"100-{int(T.replace(tzinfo=dt.timezone.utc).timestamp())}"
    eligible = {r.file_id for r in scan_reports(listing(spark)).collect()}
    assert eligible == {1, 2, 3, 6, 8, 9, 10}


def test_scope_keeps_recent_month_folders_per_station(spark):
    files = scan_reports(listing(spark))
    recent = {r.file_id for r in scope_reports(files, recent=2).collect()}
    assert recent == {1, 2, 3, 10, 9}
    listed = {r.file_id for r in scope_reports(files, recent=None, months=["2026-03"]).collect()}
    assert listed == {8}


def test_changed_files_reasons(spark):
    files = scan_reports(listing(spark))
    sig = f"100-{int(T.replace(tzinfo=dt.timezone.utc).timestamp())}"
    manifest = spark.createDataFrame(
        [(1, "2026-06/02/cierre.XLSX", sig, 1, None), (2, "x", "1-1", 1, None),
         (3, "y", f"5-{sig.split('-')[1]}", 0, "open: BadZipFile: x")],
        "file_id long, source_file string, sig string, n_records long, error string")
    reasons = {r.file_id: r.reason for r in changed_files(files, manifest).collect()}
    assert reasons[2] == "changed" and reasons[3] == "retry" and 1 not in reasons
    assert reasons[8] == "new"
    assert {r.reason for r in changed_files(files, manifest, rebuild=True).collect()} == {"rebuild"}
