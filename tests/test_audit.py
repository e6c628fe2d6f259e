"""Audit evidence beside sampled rows; the report text and cells are made up for the test."""

import datetime as dt

from dayledger.operators.audit import audit_bundle, audit_evidence

SAMPLE = ("kind string, station_id long, product string, date date, volume double, "
          "revenue double, flags string, source_file string, file_id long, sheet_idx int, "
          "source_sheet string, source_ext string, price double")
CELLS = ("file_id long, station_id long, sheet_idx int, source_sheet string, n_rows int, r int, "
         "c int, kind string, text string, num double, ts timestamp_ntz")


def test_evidence_of_sheets_documents_and_unreadable(spark):
    d = dt.date(2025, 8, 11)
    sample = spark.createDataFrame([
        ("sample", 1, "GLP", d, 15.0, 1500.0, "", "a.xlsx", 1, 0, "Resumen", "xlsx", 100.0),
        ("sample", 2, "GLP", d, 15.0, 1500.0, "", "b.xlsx", 2, 0, "Ausente", "xlsx", None),
        ("flagged", 3, "GLP", d, 9.0, 900.0, "price_out_of_range", "c.pdf", 3, None, None,
         "pdf", 999.0),
        ("sample", 4, "GNV", d, 1.0, 10.0, "", "d.xlsx", 4, 0, "Hoja1", "xlsx", None),
    ], SAMPLE)
    cells = spark.createDataFrame([
        (1, 1, 0, "Notas", 3, 0, 0, "text", "otra hoja", None, None),
        (1, 1, 1, "Resumen", 30, 0, 0, "text", "FECHA", None, None),
        (1, 1, 1, "Resumen", 30, 0, 2, "text", "11/8/25", None, None),
        (1, 1, 1, "Resumen", 30, 25, 0, "text", "lejos", None, None),
        (1, 1, 1, "Resumen", 30, 1, 12, "text", "fuera", None, None),
        (2, 2, 0, "Primera", 5, 1, 1, "number", "5", 5.0, None),
    ], CELLS)
    pages = spark.createDataFrame([
        (3, 0, "Precio 999\nResumen general del turno\nnada"),
        (3, 1, "VENTAS BRUTAS 9 gls RD$ 900\nprecio unitario"),
    ], "file_id long, page_no int, text string")
    failures = spark.createDataFrame([(4, None, "open: BadZipFile: not a zip")],
                                     "file_id long, sheet_idx int, error string")
    ev = audit_evidence(sample, cells, pages, failures)
    got = {}
    for r in ev.orderBy("station_id", "page_no", "line_no").collect():
        got.setdefault(r.station_id, []).append(r.line)
    # The named sheet's top-left block, one line per row, nine columns.
    assert got[1] == ["FECHA |  | 11/8/25 |  |  |  |  |  | "]
    # A missing sheet name falls back to the file's first sheet.
    assert got[2] == [" | 5 |  |  |  |  |  |  | "]
    # Lines with a label that the extraction reads, in text order.
    assert got[3] == ["Precio 999", "VENTAS BRUTAS 9 gls RD$ 900", "precio unitario"]
    assert got[4] == ["open: BadZipFile: not a zip"]
    bundle = {r.station_id: r for r in audit_bundle(sample, ev).collect()}
    assert len(bundle) == 4 and bundle[3].price == 999.0
    assert [(q.page_no, q.line_no) for q in bundle[3].quotes] == [(0, 0), (1, 0), (1, 1)]


def test_named_sheet_is_chosen_before_the_block_is_cut(spark):
    sample = spark.createDataFrame([("sample", 1, "GLP", dt.date(2025, 8, 11), 1.0, 1.0, "", "a.xlsx", 1, 1,
                                     "Resumen", "xlsx", 1.0)], SAMPLE)
    cells = spark.createDataFrame([(1, 1, 0, "Notas", 3, 0, 0, "text", "otra hoja", None, None),
                                   (1, 1, 1, "Resumen", 90, 40, 0, "text", "FECHA", None, None)], CELLS)
    pages = spark.createDataFrame([], "file_id long, page_no int, text string")
    failures = spark.createDataFrame([], "file_id long, sheet_idx int, error string")
    assert audit_evidence(sample, cells, pages, failures).count() == 0
