"""Screening, restatement resolution and flags on small made-up record sets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dayledger.operators.consolidation import consolidate, publishable, source_agreement
from dayledger.operators.screening import assign_status, attach_stations
from dayledger.schemas import RECORD_COLUMNS

AS_OF = dt.date(2026, 7, 1)
T0 = dt.datetime(2026, 1, 10, 8, 0)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    schema = spark.read.parquet(os.path.join(base, "stored_records.parquet")).schema
    products = spark.read.parquet(os.path.join(base, "fuel_products.parquet"))
    return schema, products


def records(spark, schema, rows):
    """Stored records from dicts; unspecified columns are null."""
    full = []
    for r in rows:
        base = {c: None for c in RECORD_COLUMNS}
        base.update({"sheet_idx": 0, "product": "GLP", "source_file": f"f{r['file_id']}.xlsx",
                     "source_sheet": "Hoja1", "source_ext": "xlsx", "mtime": T0,
                     "folder_ym": "2026-01", "folder_day": 10})
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def files_for(spark, ids, station=7):
    return spark.createDataFrame([(i, station) for i in ids], "file_id long, station_id long")


def status_of(spark, schema, rows):
    df = attach_stations(records(spark, schema, rows), files_for(spark, [r["file_id"] for r in rows]))
    return {r.file_id: r.status for r in assign_status(df, AS_OF).collect()}


def test_status_first_hit_wins(spark, tables):
    schema, _ = tables
    d = dt.date(2026, 1, 9)
    got = status_of(spark, schema, [
        {"file_id": 1, "date": d, "volume": 10.0, "revenue": 1000.0, "error": "open: Boom"},
        {"file_id": 2, "date": d, "volume": 0.0, "revenue": None},
        {"file_id": 3, "date": d, "volume": 0.0, "revenue": 5.0},
        {"file_id": 4, "date": dt.date(2026, 7, 2), "volume": 1.0, "revenue": 1.0},
        {"file_id": 5, "date": AS_OF, "volume": 1.0, "revenue": 1.0, "folder_ym": "2026-06"},
        {"file_id": 6, "date": dt.date(2025, 12, 24), "volume": 1.0, "revenue": 1.0},
        {"file_id": 7, "date": dt.date(2025, 12, 25), "volume": 1.0, "revenue": 1.0},
        {"file_id": 8, "date": dt.date(2026, 2, 2), "volume": 1.0, "revenue": 1.0},
        {"file_id": 9, "date": dt.date(2026, 2, 3), "volume": 1.0, "revenue": 1.0},
        {"file_id": 10, "date": dt.date(2019, 2, 3), "volume": 1.0, "revenue": 1.0,
         "folder_ym": "2024-13"},
        {"file_id": 11, "date": d, "volume": float("nan"), "revenue": None},
    ])
    assert got == {1: "error", 2: "empty", 3: "candidate", 4: "future", 5: "candidate",
                   6: "ghost", 7: "candidate", 8: "candidate", 9: "ghost", 10: "candidate",
                   11: "empty"}


def test_copies_and_unlisted_files_drop_out(spark, tables):
    schema, _ = tables
    row = {"file_id": 1, "date": dt.date(2026, 1, 9), "volume": 1.0, "revenue": 1.0}
    df = attach_stations(records(spark, schema, [row, row, {**row, "file_id": 2}]),
                         files_for(spark, [1]))
    assert df.count() == 1


def daily_of(spark, tables, rows):
    schema, products = tables
    df = attach_stations(records(spark, schema, rows), files_for(spark, [r["file_id"] for r in rows]))
    return consolidate(assign_status(df, AS_OF), products)


def test_latest_version_wins_whole_record(spark, tables):
    d = dt.date(2026, 1, 9)
    later = dt.datetime(2026, 1, 11, 8, 0)
    daily = daily_of(spark, tables, [
        {"file_id": 1, "date": d, "volume": 100.0, "revenue": 10000.0, "price": 100.0},
        {"file_id": 2, "date": d, "volume": 110.0, "revenue": None, "mtime": later},
        {"file_id": 3, "date": d, "volume": 120.0, "revenue": 12000.0, "folder_day": 12},
    ]).first()
    assert (daily.volume, daily.revenue, daily.price, daily.source_file) == (110.0, None, None, "f2.xlsx")
    assert daily.n_sources == 3
    # Upper median of 100, 110, 120 is 110: spread 100 * 20 / 110.
    assert daily.src_spread_pct == 18.18
    assert daily.flags == "source_disagreement"


def test_ties_break_on_file_then_sheet(spark, tables):
    d = dt.date(2026, 1, 9)
    daily = daily_of(spark, tables, [
        {"file_id": 5, "date": d, "volume": 1.0, "revenue": 100.0, "source_file": "b.xlsx"},
        {"file_id": 6, "date": d, "volume": 2.0, "revenue": 200.0, "source_file": "a.xlsx",
         "sheet_idx": 1},
        {"file_id": 7, "date": d, "volume": 3.0, "revenue": 300.0, "source_file": "a.xlsx",
         "sheet_idx": 0},
    ]).first()
    assert daily.volume == 3.0


def test_upper_median_of_two(spark, tables):
    schema, _ = tables
    d = dt.date(2026, 1, 9)
    df = records(spark, schema, [
        {"file_id": 1, "date": d, "volume": 100.0, "revenue": 1.0},
        {"file_id": 2, "date": d, "volume": 110.0, "revenue": 1.0},
        {"file_id": 3, "date": d, "volume": 0.0, "revenue": 1.0},
    ]).withColumn("station_id", F.lit(1).cast("long"))
    row = source_agreement(df).first()
    assert (row.n_sources, row.src_spread_pct) == (3, 9.09)


def test_flags_in_order_and_publishable(spark, tables):
    d = dt.date(2026, 1, 9)
    daily = {r.source_file: r for r in daily_of(spark, tables, [
        {"file_id": 1, "date": d, "volume": -5.0, "revenue": 20_000_000.0, "price": 500.0},
        {"file_id": 2, "date": dt.date(2026, 1, 8), "volume": 100.0, "revenue": 10000.0,
         "price": 80.0},
        {"file_id": 3, "date": dt.date(2026, 1, 7), "volume": 100.0, "revenue": 10000.0,
         "price": 0.0},
        {"file_id": 4, "date": dt.date(2026, 1, 6), "volume": 0.0, "revenue": 10.0,
         "price": 100.0},
    ]).collect()}
    assert daily["f1.xlsx"].flags == ("volume_out_of_range;revenue_out_of_range;"
                                      "price_out_of_range;implied_price_mismatch")
    assert daily["f2.xlsx"].flags == "implied_price_mismatch"
    assert daily["f2.xlsx"].implied_price == 100.0
    assert daily["f3.xlsx"].flags == ""
    assert daily["f4.xlsx"].implied_price is None and daily["f4.xlsx"].flags == ""
    kept = {r.source_file for r in publishable(daily_of(spark, tables, [
        {"file_id": 1, "date": d, "volume": 1.0, "revenue": 100.0, "price": 999.0},
        {"file_id": 2, "date": dt.date(2026, 1, 8), "volume": 100.0, "revenue": 10000.0,
         "price": 80.0}])).collect()}
    assert kept == {"f2.xlsx"}


def test_status_splits_partition_the_records(spark, tables):
    from dayledger.operators.screening import (drop_empty_days, route_errors, split_future,
                                               split_off_window)
    schema, _ = tables
    d = dt.date(2026, 1, 9)
    rows = [{"file_id": 1, "date": d, "volume": 1.0, "revenue": 1.0, "error": "open: Boom"},
            {"file_id": 2, "date": d, "volume": 0.0, "revenue": 0.0},
            {"file_id": 3, "date": dt.date(2026, 7, 9), "volume": 1.0, "revenue": 1.0},
            {"file_id": 4, "date": dt.date(2025, 1, 1), "volume": 1.0, "revenue": 1.0},
            {"file_id": 5, "date": d, "volume": 1.0, "revenue": 1.0}]
    screened = assign_status(attach_stations(records(spark, schema, rows),
                                             files_for(spark, [1, 2, 3, 4, 5])), AS_OF)
    assert [r.file_id for r in route_errors(screened).collect()] == [1]
    assert 2 not in {r.file_id for r in drop_empty_days(screened).collect()}
    future, rest = split_future(screened)
    ghosts, rest2 = split_off_window(screened)
    assert [r.file_id for r in future.collect()] == [3] and rest.count() == 4
    assert [r.file_id for r in ghosts.collect()] == [4] and rest2.count() == 4
