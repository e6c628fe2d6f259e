"""Streamed consolidation equals batch consolidation of everything received, batch by batch."""

import os
import tempfile

from pyspark.sql import functions as F

from sql_results import assert_same_rows, duck_for
from dayledger.plans.sql import DAILY_CTE
from dayledger.schemas import RECORD_COLUMNS
from dayledger.sources.archive import Archive
from dayledger.sources.buckets import LISTING
from dayledger.streaming.consolidate import consolidate_batch, current_daily, start_record_stream


def test_stream_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = Archive(spark, folder)
    records = a.stored_records.select(*RECORD_COLUMNS)
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    # Three arrivals; a restatement of an earlier day can arrive in any of them.
    bucket = F.abs(F.hash("file_id")) % 3
    for i in range(3):
        records.where(bucket == i).coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
    schema = records.schema
    query = start_record_stream(spark, f"{landing}/*", state, a.report_files, a.products, schema,
                                files_per_batch=1)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    assert_same_rows(current_daily(spark, state, schema), duck_for(folder),
                     f"WITH {DAILY_CTE}\nSELECT * FROM daily")


def test_interrupted_batch_is_written_again(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    a = Archive(spark, folder)
    records = a.stored_records.select(*RECORD_COLUMNS)
    # What a crash leaves behind: some rows of the batch, but no mark that the write ended.
    half = tmp_path / "records" / "data" / "lost" / "_bucket=700"
    records.limit(50).write.parquet(str(half))
    listing = tmp_path / "records" / "versions" / "v-000000000000" / "attempt-lost"
    spark.createDataFrame([(700, "lost/_bucket=700")], LISTING).write.json(str(listing))
    (listing / "_SUCCESS").unlink()
    for _ in range(2):  # the second run is a replay after success
        consolidate_batch(spark, records, 0, str(tmp_path), a.report_files, a.products)
    assert_same_rows(current_daily(spark, str(tmp_path), records.schema), duck_for(folder), f"WITH {DAILY_CTE}\nSELECT * FROM daily")
