"""Incremental state: bucketed tables, the record store by file and the ledger by day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dayledger.operators.consolidation import consolidate
from dayledger.operators.ledger import DayLedger, RecordStore
from dayledger.operators.screening import assign_status, attach_stations
from dayledger.schemas import DAILY_COLUMNS, RECORD_COLUMNS
from dayledger.sources.archive import Archive
from dayledger.sources.buckets import BucketTable


@pytest.fixture(scope="module")
def archive(spark, data_root):
    return Archive(spark, os.path.join(data_root, "sf0.001"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files_below(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_bucket_table_replaces_only_named_buckets(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, "k int, v string")

    table = BucketTable(spark, str(tmp_path), rows((0, "")).schema, F.col("k") % 10)
    assert table.version() is None and table.read().count() == 0
    assert table.commit(rows((1, "a"), (2, "b"), (12, "c"))) == 0
    before = files_below(tmp_path)
    assert table.commit(rows((11, "d")), [1]) == 1
    assert table.commit(rows((22, "e"))) == 2  # added, nothing replaced
    assert table.commit(rows((33, "never")), None, version=1) == 1  # a repeated commit changes nothing
    assert sorted(map(tuple, table.read().collect())) == [(2, "b"), (11, "d"), (12, "c"), (22, "e")]
    assert sorted(r.v for r in table.read([1, 7]).collect()) == ["d"]
    assert sorted(r.v for r in table.read(version=0).collect()) == ["a", "b", "c"]
    table.commit(rows().limit(0), [2])  # a bucket may lose all its rows
    assert [r.v for r in table.read().collect()] == ["d"]
    after = files_below(tmp_path)
    assert before.items() <= after.items()


def test_one_changed_file_writes_one_bucket(spark, archive, tmp_path):
    store = RecordStore(spark, str(tmp_path), archive.stored_records, archive.manifest)
    none = archive.stored_records.limit(0)
    file = archive.stored_records.where("error IS NULL").agg(F.max("file_id")).first()[0]
    changed = spark.createDataFrame([(file, "x.xlsx", "1-1")], "file_id long, source_file string, sig string")
    store.replace_files(changed.limit(0), none, none, "2026-07-02")
    first = store.records.folders()
    fresh = archive.stored_records.where(F.col("file_id") == file).limit(1).withColumn("volume", F.lit(1.5))
    gone = store.replace_files(changed, none, fresh, "2026-07-02")
    second = store.records.folders()
    assert gone.count() == archive.stored_records.where(F.col("file_id") == file).count()
    assert sum(first[b] != second[b] for b in first) == 1 and set(first) == set(second)
    assert [r.volume for r in store.records.read().where(F.col("file_id") == file).collect()] == [1.5]
    entry = store.current_manifest().where(F.col("file_id") == file).collect()
    assert [(r.sig, r.n_records) for r in entry] == [("1-1", 1)]


def test_changed_days_equal_a_full_run(spark, archive, tmp_path):
    """Files change, move to another day and are deleted; the daily table stays what a full run gives."""
    records = archive.stored_records.select(*RECORD_COLUMNS)
    ledger = DayLedger(spark, str(tmp_path), records.schema)
    picked = [r.file_id for r in records.where("date BETWEEN '2024-03-01' AND '2024-03-20' AND error IS NULL")
              .select("file_id").distinct().orderBy("file_id").collect()]
    deleted, edited = picked[::2], picked[1::2]
    assert deleted and edited
    ledger.update(records, None, archive.report_files, archive.products)
    before = ledger.daily.folders()
    gone = records.where(F.col("file_id").isin(picked))
    fresh = (gone.where(F.col("file_id").isin(edited)).withColumn("volume", F.col("volume") + 7)
             .withColumn("date", F.date_add("date", 40)).withColumn("folder_ym", F.lit(None).cast("string")))
    ledger.update(fresh, gone, archive.report_files, archive.products)
    now = records.where(~F.col("file_id").isin(picked)).unionByName(fresh)
    for as_of in (dt.date(2024, 4, 11), "2026-07-01", "2026-07-15"):
        whole = consolidate(assign_status(attach_stations(now, archive.report_files), as_of), archive.products)
        assert same(ledger.current(as_of).select(*DAILY_COLUMNS), whole)
    changed = {b for b in before if before[b] != ledger.daily.folders().get(b)}
    assert 0 < len(changed) <= 5 < len(before)
