"""Published files read back as the rows that were written."""

import os
import tempfile

from dayledger.plans.common import daily_table
from dayledger.schemas import DAILY_COLUMNS
from dayledger.sources.outputs import read_daily_csv, write_daily_csv, write_daily_json


def test_daily_csv_round_trip(spark, data_root):
    daily = daily_table(spark, os.path.join(data_root, "odd")).select(*DAILY_COLUMNS)
    out = os.path.join(tempfile.mkdtemp(prefix="outputs-"), "daily_csv")
    write_daily_csv(daily, out)
    back = read_daily_csv(spark, out)
    assert back.columns == DAILY_COLUMNS
    assert daily.exceptAll(back).count() == 0 and back.exceptAll(daily).count() == 0
    first = open(next(os.path.join(out, f) for f in sorted(os.listdir(out))
                      if f.endswith(".csv"))).readline().strip()
    assert first.split(",") == DAILY_COLUMNS


def test_daily_json_keeps_provenance(spark, data_root):
    daily = daily_table(spark, os.path.join(data_root, "sf0.001"), keep_provenance=True)
    out = os.path.join(tempfile.mkdtemp(prefix="outputs-"), "daily_json")
    write_daily_json(daily, out)
    back = spark.read.json(out)
    assert set(back.columns) == set(DAILY_COLUMNS) | {"folder_ym", "folder_day", "mtime"}
    assert back.count() == daily.count()
