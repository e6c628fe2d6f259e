"""Label-anchored extraction: layouts at any offset give the same record; made-up reports."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayledger.operators import documents, sheets

CELL_SCHEMA = ("file_id long, station_id long, sheet_idx int, source_sheet string, n_rows int, "
               "r int, c int, kind string, text string, num double, ts timestamp_ntz")
FILES_SCHEMA = "file_id long, source_file string"


def daily_sheet(r0, c0):
    """A made-up daily summary block placed with its top-left label at (r0, c0)."""
    rows = [
        (r0, c0, "text", "Fecha:", None), (r0, c0 + 2, "number", "45880", 45880.0),
        (r0 + 1, c0, "text", "Precio", None), (r0 + 1, c0 + 1, "number", "0", 0.0),
        (r0 + 2, c0, "text", "PRECIO ACTUAL", None), (r0 + 2, c0 + 3, "text", "137.48", None),
        (r0 + 3, c0, "text", "RESUMEN VENTAS", None), (r0 + 3, c0 + 1, "text", "Galones", None),
        (r0 + 4, c0, "text", "Efectivo:", None), (r0 + 4, c0 + 1, "number", "10", 10.0),
        (r0 + 4, c0 + 2, "text", "1,000.50", None),
        (r0 + 5, c0 + 1, "text", "Tarjetas", None), (r0 + 5, c0 + 2, "number", "5", 5.0),
        (r0 + 6, c0, "text", "TARJETA", None), (r0 + 6, c0 + 3, "number", "500", 500.0),
        (r0 + 7, c0, "text", "Total", None), (r0 + 7, c0 + 1, "number", "15", 15.0),
        (r0 + 7, c0 + 2, "text", "nota", None), (r0 + 7, c0 + 5, "number", "1500.5", 1500.5),
        (r0 + 9, c0 + 4, "text", "CONTROL INVENTARIO", None),
        (r0 + 10, c0 + 4, "text", "Ventas", None), (r0 + 10, c0 + 6, "number", "14.9", 14.9),
    ]
    return rows


def as_cells(spark, blocks):
    data = []
    for file_id, rows in blocks:
        n = max(r for r, *_ in rows) + 1
        data += [(file_id, 1, 0, "Hoja1", n, r, c, k, t, num, None) for r, c, k, t, num in rows]
    return spark.createDataFrame(data, CELL_SCHEMA)


def test_product_phrases_may_cross_rows_but_not_gaps(spark):
    def column(*texts):
        return [(i, 0, "text", t, None) for i, t in enumerate(texts)]

    cells = as_cells(spark, [
        (1, column("nota", "subtotal", "GLP")), (2, column("total", "otra cosa", "GLP")),
        (3, column("total", " ", "GLP")), (4, column("Inventario", "GNL")), (5, column("x"))])
    found = {r.file_id: r.product for r in sheets.classify_sheets(sheets.prepare_cells(cells)).collect()}
    assert found == {1: "GLP", 2: None, 3: "GLP", 4: "GNV", 5: None}


def test_only_rows_with_labels_are_gathered(spark):
    """A sheet with many data rows becomes a small row."""
    from dayledger.operators.sheet_readings import gather_sheets
    data = [(100 + i, c, "number", str(i), float(i)) for i in range(3000) for c in (0, 1)]
    prepared = sheets.prepare_cells(as_cells(spark, [(1, daily_sheet(0, 0) + data)]))
    sheet = gather_sheets(prepared, lambda x: x["norm"] == "TOTAL", ["TOTAL GLP"]).first()
    assert {x.r for x in sheet.cells} == set(sheet.by_row) == {7} and sheet.txt.split()[0] == "TOTAL"
    files = spark.createDataFrame([(1, "2025-08/12/a.xlsx")], FILES_SCHEMA)
    record = sheets.sheet_records(prepared, files).first()
    assert (record.volume, record.revenue, record.inv_ventas) == (15.0, 1500.5, 14.9)


def test_lookups_search_labels_only(spark):
    """Cells beside a label are found through their row, so the searched array holds none of them."""
    from dayledger.operators.sheet_readings import gather_sheets
    prepared = sheets.prepare_cells(as_cells(spark, [(1, daily_sheet(0, 0))]))
    sheet = gather_sheets(prepared, lambda x: x["norm"].startswith("T"), []).first()
    assert [(x.r, x.c, x.norm) for x in sheet.cells] == [(5, 1, "TARJETAS"), (6, 0, "TARJETA"), (7, 0, "TOTAL")]
    assert [len(sheet.by_row[r]) for r in (5, 6, 7)] == [2, 2, 4]


def test_documents_are_searched_once_for_each_sales_line(spark):
    docs = spark.createDataFrame([(1, "VENTAS BRUTAS 6,492.725 GLS RD$ 860,935.39 HORA DE INICIO 01/02/24")],
                                 "file_id long, doc string")
    records = documents.document_records(docs, spark.createDataFrame([(1, "a.pdf")], FILES_SCHEMA))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"doc#\d+, VENTAS BRUTAS|RLIKE VENTAS BRUTAS", plan)) == 1
    record = records.first()
    assert (record.volume, record.revenue, str(record.date)) == (6492.725, 860935.39, "2024-02-01")


def test_sheet_record_independent_of_offset(spark):
    cells = as_cells(spark, [(1, daily_sheet(0, 0)), (2, daily_sheet(7, 3)),
                             (3, daily_sheet(2, 1) + daily_sheet(2, 1))])
    files = spark.createDataFrame([(1, "2025-08/12/a.xlsx"), (2, "2025-08/12/b.XLSX"),
                                   (3, "2025-08/b.ods")], FILES_SCHEMA)
    got = {r.file_id: r for r in sheets.sheet_records(sheets.prepare_cells(cells), files).collect()}
    assert set(got) == {1, 2, 3}
    for r in got.values():
        assert r.date == dt.date(2025, 8, 11)
        assert r.product == "GLP"
        assert (r.volume, r.revenue, r.price) == (15.0, 1500.5, 137.48)
        assert (r.pay_efectivo_vol, r.pay_efectivo_rev) == (10.0, 1000.5)
        # A later repeat of a method overwrites only the fields it has.
        assert (r.pay_tarjeta_vol, r.pay_tarjeta_rev) == (500.0, None)
        assert r.inv_ventas == 14.9
        assert r.pay_tickets_vol is None and r.volume_neto is None
    assert got[2].source_ext == "xlsx" and got[3].source_ext == "ods"


def test_sheet_without_product_or_rows_yields_nothing(spark):
    short = [row for row in daily_sheet(0, 0) if row[0] < 5]
    plain = [row if row[3] != "RESUMEN VENTAS" else (row[0], row[1], "text", "RESUMEN", None)
             for row in daily_sheet(0, 0)]
    cells = as_cells(spark, [(1, short), (2, plain)])
    files = spark.createDataFrame([(1, "a.xlsx"), (2, "b.xlsx")], FILES_SCHEMA)
    assert sheets.sheet_records(sheets.prepare_cells(cells), files).count() == 0


def test_phrase_split_across_cells_classifies(spark):
    rows = [(0, 0, "text", "Total", None), (0, 3, "text", "GNL", None)]
    cells = as_cells(spark, [(1, rows)])
    assert sheets.classify_sheets(sheets.prepare_cells(cells)).first().product == "GNV"


# Made-up text of a two-page PDF sales report.
REPORT_PAGES = [
    "Estación de prueba\nHora de inicio 10/8/25 06:00\nHora de finalización: 11/08/25 05:59\n"
    "Producto principal GLP\nPrecio: 130.00\nPRECIO 137.48\n",
    "Resumen de ventas GLP\nVENTAS BRUTAS 6,492.725 gls RD$ 860,935.39\n"
    "VENTAS NETAS 6,400.000 gls RD$ 850,000.00\nEfectivo 1,000.5 gls RD$ 137,000.00\n"
    "Tarjeta Marti 10 GLS RD 1,300\n",
]


def doc_records(spark, pages):
    rows = [(fid, i, t) for fid, texts in pages for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_id long, page_no int, text string")
    files = spark.createDataFrame([(fid, f"2025-08/12/r{fid}.PDF") for fid, _ in pages],
                                  FILES_SCHEMA)
    return {r.file_id: r for r in documents.document_records(documents.document_text(df),
                                                             files).collect()}


def test_document_record(spark):
    r = doc_records(spark, [(1, REPORT_PAGES), (2, list(reversed(REPORT_PAGES)))])
    assert set(r) == {1, 2}
    one = r[1]
    # The colon after the end label rules its date out, so the start date counts.
    assert one.date == dt.date(2025, 8, 10) and one.product == "GLP"
    assert (one.volume, one.revenue, one.price) == (6492.725, 860935.39, 137.48)
    assert (one.volume_neto, one.revenue_neto) == (6400.0, 850000.0)
    assert (one.pay_efectivo_vol, one.pay_efectivo_rev) == (1000.5, 137000.0)
    assert (one.pay_tarjeta_marti_vol, one.pay_tarjeta_marti_rev) == (10.0, 1300.0)
    assert one.pay_tarjeta_vol is None and one.source_ext == "pdf"


def test_document_fallback_and_start_date(spark):
    pages = ["Hora de inicio 3/5/24 06:00\nGas natural\nVenta total 1,234.5\n"
             "Total 10 20\nTOTAL 1,000.0 2,500.75\n"]
    r = doc_records(spark, [(1, pages), (2, ["sin fecha\nVENTA TOTAL 5"])])
    assert set(r) == {1}
    assert r[1].date == dt.date(2024, 5, 3) and r[1].product == "GNV"
    assert (r[1].volume, r[1].revenue) == (1234.5, 2500.75)


@pytest.mark.parametrize("text,day", [
    ("Hora de inicio 10/8/25 06:00\nHora de finalización\n 11/08/25 05:59", dt.date(2025, 8, 11)),
    ("Hora de finalización: 11/08/25\nHora de inicio 10/8/25", dt.date(2025, 8, 10)),
    ("finalización del turno 9/8/25\nfinalización 11/08/25\nHora de inicio 10/8/25", dt.date(2025, 8, 11)),
    ("finalización 41/08/25\nHora de inicio 10/8/25", dt.date(2025, 8, 10)),
    ("finalización: 11/08/25", None),
])
def test_document_date_follows_its_label(spark, text, day):
    pages = spark.createDataFrame([(1, 0, text)], "file_id long, page_no int, text string")
    found = documents.document_dates(documents.document_text(pages)).collect()
    assert [r.date for r in found] == ([day] if day else [])


@pytest.mark.parametrize("text,product", [
    ("PRODUCTO PRINCIPAL GLP gas natural", "GLP"), ("gnl", "GNV"), ("nada", "GLP"),
])
def test_document_product(spark, text, product):
    df = spark.createDataFrame([(1, text)], "file_id long, doc string")
    docs = df.selectExpr("file_id", "upper(doc) AS doc")
    assert documents.classify_documents(docs).first().product == product


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 40), st.integers(0, 30), st.booleans())
def test_any_offset_reads_the_same_record(spark, r0, c0, with_notes):
    """A property over random placements of the block, with or without unrelated notes."""
    rows = daily_sheet(r0, c0)
    if with_notes:
        rows = rows + [(r0 + 12, c0, "text", "observacion del turno " * 20, None),
                       (r0 + 1, c0 + 20, "text", "nota", None)]
    cells = as_cells(spark, [(1, rows)])
    files = spark.createDataFrame([(1, "2025-08/12/a.xlsx")], FILES_SCHEMA)
    r = sheets.sheet_records(sheets.prepare_cells(cells), files).first()
    assert (r.date, r.volume, r.revenue, r.price, r.inv_ventas) == (
        dt.date(2025, 8, 11), 15.0, 1500.5, 137.48, 14.9)


def test_cells_beside_no_label_are_not_read(spark):
    """Numbers and dates are read after the join with the labels, from the few cells beside one."""
    prepared = sheets.prepare_cells(as_cells(spark, [(1, daily_sheet(0, 0))]), sheets.SHEET_ROW)
    anchors = sheets.find_anchors(prepared, sheets.label_match("TOTAL"))
    for found in (sheets.value_right(anchors, prepared), sheets.numbers_right(anchors, prepared)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("Join Inner"):].split("\n", 1)[1]
        assert "try_cast" not in below and "gettimestamp" not in below.lower()
    assert [(r.ordinal, r.value_c, r.value) for r in sheets.numbers_right(anchors, prepared).orderBy("ordinal").collect()
            ] == [(1, 1, 15.0), (2, 5, 1500.5)]


def test_labels_are_told_before_rows_are_gathered(spark):
    """No gathered row is searched for labels or put in order by a comparison written in the plan."""
    prepared = sheets.prepare_cells(as_cells(spark, [(1, daily_sheet(0, 0))]))
    plan = sheets.sheet_totals(prepared)._jdf.queryExecution().optimizedPlan().toString()
    assert "exists(" not in plan and "array_sort(" not in plan
