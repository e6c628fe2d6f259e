"""Default extraction and screening profile of the report archive.

Every value here is a parameter default: jobs accept overrides, so one code base can serve
other layouts, products or thresholds.
"""

from __future__ import annotations

import datetime as _dt

# Day the screening treats as "today" unless a caller passes one.
DEFAULT_AS_OF = _dt.date(2026, 7, 1)

# Years a parsed business date may fall in (inclusive).
MIN_YEAR, MAX_YEAR = 2018, 2031

# Spreadsheet serial dates: accepted numeric range and the day serial 0 stands for.
SERIAL_MIN, SERIAL_MAX = 30000, 80000
SERIAL_ORIGIN = _dt.date(1899, 12, 30)

# Folder grace window: a record may be dated this many days before its folder month starts
# and after it ends.
GRACE_BEFORE_DAYS, GRACE_AFTER_DAYS = 7, 2

# Consolidation thresholds.
PRICE_MISMATCH_TOLERANCE = 0.15     # |implied - printed| / printed
SOURCE_DISAGREEMENT_PCT = 2.0       # rounded spread of restatements, in percent

# KPI windows.
TRAILING_DAYS = 30
RECENT_DAYS = 120
TRAILING_MONTHS = 13
FLAT_GROWTH_PCT = 0.05
PACE_AHEAD, PACE_BEHIND = 1.05, 0.95

# Reconciliation checks.
PAYMENT_TOLERANCE = 0.02
INVENTORY_TOLERANCE = 0.10
THIN_MONTH_DAYS = 10
LOW_MONTHS = 10
LOW_COVERAGE = 0.5

# Nightly rescan scope: most recent month folders per station.
RECENT_FOLDERS = 3

# Report file extensions the decoders understand.
REPORT_EXTENSIONS = ["xls", "xlsx", "ods", "pdf"]
WORKBOOK_EXTENSIONS = ["xls", "xlsx", "ods"]

# Label vocabulary of the sheet layout (compared after text folding).
DATE_LABEL_PREFIX = "FECHA"
PRICE_LABEL_PREFIX = "PRECIO"
SUMMARY_HEADER = "RESUMEN VENTAS"
GENERIC_TOTAL = "TOTAL"
INVENTORY_SALES_LABEL = "VENTAS"
TOTAL_LABELS = {"GLP": "TOTAL GLP", "GNV": "TOTAL GNL"}
TOTAL_SEARCH_ROWS = 15          # rows below the header that may hold a generic total
BLOCK_COLUMN_SLACK = 1          # columns left or right of the header column
NUMBER_SPAN = 12                # columns scanned right of a label for numbers
VALUE_SPAN = 8                  # columns scanned right of a label for any value
INVENTORY_SPAN = 4              # columns scanned right of the inventory sales label
MIN_SHEET_ROWS = 6

# Phrases that decide a sheet's product; GNV phrases win over GLP ones.
SHEET_GNV_PHRASES = ["TOTAL GNL", "METROS CUBICOS", "TROPIGAS NATURAL", "INVENTARIO GNL"]
SHEET_GLP_PHRASES = ["TOTAL GLP", "INVENTARIO GLP"]
SHEET_GLP_PHRASE_PAIR = ["RESUMEN VENTAS", "GALONES"]

# Payment labels of the sheet summary block (folded, trailing colon removed) and their method.
SHEET_PAYMENT_LABELS = {
    "EFECTIVO": "efectivo",
    "TARJETA": "tarjeta",
    "TARJETAS": "tarjeta",
    "LOTES DE TARJETAS": "tarjeta",
    "BONOGAS": "bonogas",
    "CREDITO": "credito",
    "PREPAGO": "prepago",
    "OTROS": "otros",
}

# Document (PDF export) layout: product phrases, date labels and payment labels.
DOC_GLP_PHRASES = ["PRODUCTO PRINCIPAL GLP", "RESUMEN DE VENTAS GLP"]
DOC_GNV_WORDS = ["GNL", "NATURAL"]
DOC_END_LABEL = "FINALIZACION"
DOC_START_LABEL = "HORA DE INICIO"
# A printed amount in document text (thousands commas allowed) and the "<label> <volume> gls
# RD$ <revenue>" line the sales summary prints for gross, net and per-method sales.
DOC_NUMBER = r"([\d,]+\.?\d*)"
DOC_PAIR_TAIL = r"\s+" + DOC_NUMBER + r"\s*GLS\s*RD\$?\s*" + DOC_NUMBER
DOC_GROSS_LABEL = "VENTAS BRUTAS"
DOC_NET_LABEL = "VENTAS NETAS"
DOC_PRICE_LABEL = "PRECIO"
DOC_TOTAL_SALES_LABEL = "VENTA TOTAL"
DOC_METER_TOTAL_LABEL = "TOTAL"
# Short dates printed beside the shift times.
DOC_DATE = r"(\d{1,2}/\d{1,2}/\d{2,4})"
DOC_PAYMENT_LABELS = {
    "efectivo": "EFECTIVO",
    "tarjeta": "LOTES DE TARJETAS",
    "bonogas": "BONOGAS",
    "tarjeta_marti": "TARJETA MARTI",
    "tickets": "TICKETS",
}

# Every label that a figure of a document is read by.
DOC_LABELS = [DOC_END_LABEL, DOC_START_LABEL, DOC_GROSS_LABEL, DOC_NET_LABEL, DOC_PRICE_LABEL,
              DOC_TOTAL_SALES_LABEL, *DOC_PAYMENT_LABELS.values()]
EVIDENCE_ROWS, EVIDENCE_COLS = 20, 9
