"""Record-store upsert, rebuild and refresh on a sample archive."""

import os

import pytest
from pyspark.sql import functions as F

from dayledger.operators import extraction
from dayledger.operators.ingest import changed_files, distinct_stored, scan_reports
from dayledger.plans import pipeline
from dayledger.schemas import RECORD_COLUMNS
from dayledger.sources.archive import Archive


@pytest.fixture(scope="module")
def archive(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, Archive(spark, folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebuild_upsert_equals_fresh_extraction(spark, archive):
    folder, a = archive
    store = pipeline.upsert_file_records(spark, folder, rebuild=True)
    fresh = extraction.extract_reports(scan_reports(a.report_files), a.sheet_cells,
                                       a.document_pages, a.decode_failures)
    # Every listed eligible file was re-extracted; records of other manifest entries stay.
    eligible = scan_reports(a.report_files).select("file_id")
    assert same(store.join(eligible, "file_id", "left_semi").select(*RECORD_COLUMNS),
                fresh.select(*RECORD_COLUMNS))
    others = distinct_stored(a.stored_records).join(eligible, "file_id", "left_anti")
    assert same(store.join(eligible, "file_id", "left_anti").select(*RECORD_COLUMNS),
                others.select(*RECORD_COLUMNS))


def test_upsert_keeps_unchanged_files(spark, archive):
    folder, a = archive
    store = pipeline.upsert_file_records(spark, folder)
    changed = changed_files(scan_reports(a.report_files), a.manifest).select("file_id")
    kept = distinct_stored(a.stored_records).join(changed, "file_id", "left_anti")
    assert same(store.join(changed, "file_id", "left_anti").select(*RECORD_COLUMNS),
                kept.select(*RECORD_COLUMNS))
    assert changed.count() > 0


def test_manifest_after_rewrites_changed_entries(spark, archive):
    _, a = archive
    files = scan_reports(a.report_files)
    changed = changed_files(files, a.manifest)
    fresh = extraction.extract_reports(changed, a.sheet_cells, a.document_pages,
                                       a.decode_failures)
    after = extraction.manifest_after(a.manifest, changed, fresh, "2026-07-02 01:30:00")
    assert after.groupBy("file_id").count().where(F.col("count") > 1).count() == 0
    # No listed eligible file is left needing a parse, apart from those that failed again.
    again = changed_files(files, after).where(F.col("reason") != "retry")
    assert again.count() == 0


def test_incremental_refresh_document(spark, archive):
    folder, a = archive
    doc = pipeline.incremental_refresh(spark, folder)
    series = doc.where(F.col("product").isNotNull())
    combined = doc.where(F.col("product").isNull())
    assert combined.count() == 1 and combined.first().combined.total_records > 0
    assert series.groupBy("station_id", "product").count().where("count > 1").count() == 0
    row = series.orderBy("station_id", "product").first()
    assert row.kpis.as_of == row.coverage.end
    assert [m.month for m in row.monthly] == sorted(m.month for m in row.monthly)
    assert all(len(v) == 12 for v in row.seasonality.values())


def test_second_refresh_equals_a_first_one(spark, archive, tmp_path):
    """A run on the state of an earlier day gives the document that a run from scratch gives, and writes few days."""
    folder, _ = archive
    state = f"{tmp_path}/state"
    pipeline.incremental_refresh(spark, folder, as_of="2026-06-01", recent=1, state=state)
    versions = len(os.listdir(f"{state}/ledger/daily/versions"))
    later = pipeline.incremental_refresh(spark, folder, state=state)
    assert len(os.listdir(f"{state}/ledger/daily/versions")) == versions + 1
    whole = pipeline.incremental_refresh(spark, folder)
    assert sorted(map(str, later.collect())) == sorted(map(str, whole.collect()))


def test_second_store_refresh_only_retries(spark, archive, tmp_path):
    """The state that one run leaves makes the next one keep every file but those that failed."""
    folder, a = archive
    first = pipeline.refresh_record_store(spark, folder, out_dir=f"{tmp_path}/first")
    done = {r.action: r["count"] for r in first.groupBy("action").count().collect()}
    assert {"new", "changed", "forgotten", "kept"} <= set(done)
    second = pipeline.refresh_record_store(spark, folder, state=f"{tmp_path}/first",
                                           out_dir=f"{tmp_path}/second")
    assert {r.action for r in second.select("action").distinct().collect()} <= {"kept", "retry"}
    kept = spark.read.parquet(f"{tmp_path}/first/parse_manifest.parquet")
    assert kept.count() == sum(done.values()) - done["forgotten"]
    # Without failed files there is nothing to do, and nothing is written.
    os.mkdir(tmp_path / "clean")
    kept.withColumn("error", F.lit(None).cast("string")).write.parquet(
        f"{tmp_path}/clean/parse_manifest.parquet")
    spark.read.parquet(f"{tmp_path}/first/stored_records.parquet").write.parquet(
        f"{tmp_path}/clean/stored_records.parquet")
    third = pipeline.refresh_record_store(spark, folder, state=f"{tmp_path}/clean",
                                          out_dir=f"{tmp_path}/third")
    assert {r.action for r in third.select("action").distinct().collect()} == {"kept"}
    assert not os.path.exists(tmp_path / "third")
