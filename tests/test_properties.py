"""Properties: partitioning and input order change nothing; the day summary equals a direct
computation on random restatement sets."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayledger.operators.consolidation import consolidate, day_summary
from dayledger.operators.screening import assign_status, attach_stations
from dayledger.schemas import MEASURES, PAY_COLUMNS
from dayledger.sources.archive import Archive


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_table_independent_of_partitioning(spark, data_root):
    a = Archive(spark, os.path.join(data_root, "sf0.001"))
    base = a.stored_records

    def daily(records):
        return consolidate(assign_status(attach_stations(records, a.report_files),
                                         dt.date(2026, 7, 1)), a.products)

    reference = daily(base)
    assert same(reference, daily(base.repartition(1)))
    assert same(reference, daily(base.repartition(7).orderBy(F.rand(seed=3))))


VERSION = st.tuples(st.integers(0, 3), st.integers(0, 2), st.sampled_from(["a", "b"]),
                    st.sampled_from([0.0, -5.0, 100.0, 110.0, 120.0, 120.0, None]))


@settings(max_examples=15, deadline=None)
@given(st.lists(VERSION, min_size=1, max_size=6, unique_by=lambda v: (v[0], v[1], v[2])))
def test_day_summary_matches_direct_computation(spark, versions):
    rows = [(1, "GLP", dt.date(2026, 1, 5), i, dt.datetime(2026, 1, 1 + m), d, f, vol)
            for i, (m, d, f, vol) in enumerate(versions)]
    df = spark.createDataFrame(rows, "station_id long, product string, date date, sheet_idx int, "
                                     "mtime timestamp, folder_day int, source_file string, "
                                     "volume double")
    nothing = F.lit(None).cast("double")
    full = df.select(
        "*", F.lit(1).cast("long").alias("file_id"),
        *[nothing.alias(c) for c in ["revenue", "price", "volume_neto", "revenue_neto",
                                     "inv_ventas", *PAY_COLUMNS]],
        F.lit("Hoja1").alias("source_sheet"), F.lit("xlsx").alias("source_ext"),
        F.lit("2026-01").alias("folder_ym"))
    got = day_summary(full).first()
    # Latest version: greatest (mtime, folder_day), then least (source_file, sheet_idx).
    order = sorted(range(len(versions)),
                   key=lambda i: (-versions[i][0], -versions[i][1], versions[i][2], i))
    assert got.w.sheet_idx == order[0]
    assert got.n_sources == len(versions)
    nonzero = sorted(v[3] for v in versions if v[3] not in (None, 0.0))
    if nonzero:
        expect = round(100 * (nonzero[-1] - nonzero[0]) / nonzero[len(nonzero) // 2], 2)
        assert abs(got.src_spread_pct - expect) < 1e-9
    else:
        assert got.src_spread_pct == 0.0


def test_upper_median_of_a_hot_day(spark):
    """One day with thousands of volumes spread over many buckets, next to days with few. The spread is
    relative to the median, so it tells neighbouring values apart."""
    rows = [(1, float(v) * 0.37 + 90.0) for v in range(4000) for _ in range(1 + v % 3)]
    rows += [(2, 5.5), (2, 5.5), (2, 7.25), (3, -1.0), (4, 5.25), (4, 5.75), (5, 0.0)]
    df = spark.createDataFrame(rows, "station_id long, volume double").repartition(5)
    nothing = [F.lit(None).cast("double").alias(c) for c in MEASURES if c != "volume"]
    full = df.select("*", *nothing, *[F.lit("x").alias(c) for c in (
        "source_file", "source_sheet", "source_ext", "folder_ym")], *[F.lit(0).alias(c) for c in (
            "file_id", "sheet_idx", "folder_day")], F.lit(dt.datetime(2026, 1, 1)).alias("mtime"))
    got = {r.station_id: r for r in day_summary(full, ["station_id"]).collect()}
    for k in range(1, 6):
        values = sorted(v for key, v in rows if key == k)
        assert got[k].n_sources == len(values)
        median = values[len(values) // 2]
        expected = 100 * (values[-1] - values[0]) / median if median else 0.0
        assert abs(got[k].src_spread_pct - expected) <= 0.005001


def test_restatement_history_of_a_busy_day(spark):
    """Hundreds of versions of one day spread over several file days, next to a quiet day."""
    from dayledger.operators.consolidation import restatement_history
    base = dt.datetime(2026, 1, 1)
    rows = [(1, "GLP", dt.date(2026, 1, 5), i, i % 3, f"f{i % 7}.xlsx",
             base + dt.timedelta(hours=(i * 7) % 90), i % 4, float(i % 11) if i % 13 else None,
             float(i))
            for i in range(300)]
    rows.append((1, "GNV", dt.date(2026, 1, 5), 999, 0, "g.xlsx", base, 0, 1.0, 2.0))
    df = spark.createDataFrame(rows, "station_id long, product string, date date, file_id long, "
                                     "sheet_idx int, source_file string, mtime timestamp, "
                                     "folder_day int, volume double, revenue double")
    got = {r.file_id: r for r in restatement_history(df.repartition(4)).collect()}
    busy = sorted((r for r in rows if r[1] == "GLP"),
                  key=lambda r: (r[6], r[7], [-ord(ch) for ch in r[5]], -r[4]))
    for version, r in enumerate(busy, start=1):
        g = got[r[3]]
        assert g.version == version
        assert g.is_winner == (version == len(busy))
        prev = busy[version - 2] if version > 1 else None
        want = None if prev is None or prev[8] is None or r[8] is None else r[8] - prev[8]
        assert g.volume_change == want
    assert got[999].version == 1 and got[999].is_winner and got[999].volume_change is None


def test_extraction_independent_of_cell_order(spark, data_root):
    """Records read from cells do not depend on how the cells are ordered or partitioned."""
    from dayledger.operators import sheets
    a = Archive(spark, os.path.join(data_root, "sf0.001"))
    cells = a.sheet_cells

    def records(c):
        return sheets.sheet_records(sheets.prepare_cells(c), a.report_files)

    assert same(records(cells), records(cells.repartition(9).orderBy(F.rand(seed=11))))
