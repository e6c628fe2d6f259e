"""Sheet extraction jobs over an archive folder's decoded workbook cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators import sheets as ops
from dayledger.plans.cellsql import CELLS_CTE, SHEETS_CTE
from dayledger.schemas import PAY_METHODS
from dayledger.sources.archive import Archive

# Label the lookup jobs anchor on by default: cells whose folded text equals the GLP total
# label, whose two numbers to the right are the day's volume and revenue.
DEFAULT_LABEL, DEFAULT_MODE = "TOTAL GLP", "equals"


def _prepared(spark: SparkSession, folder: str, by: list[str] = ops.SHEET) -> DataFrame:
    return ops.prepare_cells(Archive(spark, folder).sheet_cells, by)


def normalize_cell_text(spark: SparkSession, folder: str) -> DataFrame:
    """Folded text of every distinct cell."""
    return ops.normalize_cell_text(Archive(spark, folder).sheet_cells)


NORMALIZE_CELL_TEXT_SQL = f"WITH {CELLS_CTE}\nSELECT file_id, sheet_idx, r, c, norm AS norm_text FROM pc"


def coerce_cell_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Number reading of every distinct cell."""
    return ops.coerce_cell_numbers(Archive(spark, folder).sheet_cells)


COERCE_CELL_NUMBERS_SQL = f"WITH {CELLS_CTE}\nSELECT file_id, sheet_idx, r, c, value FROM pc"


def coerce_cell_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date reading of every distinct cell."""
    return ops.coerce_cell_dates(Archive(spark, folder).sheet_cells)


COERCE_CELL_DATES_SQL = f"WITH {CELLS_CTE}\nSELECT file_id, sheet_idx, r, c, as_date AS value FROM pc"


def find_label_anchors(spark: SparkSession, folder: str, label: str = DEFAULT_LABEL,
                       mode: str = DEFAULT_MODE, max_row: int | None = None) -> DataFrame:
    """Cells whose folded text matches a label."""
    return ops.find_anchors(_prepared(spark, folder, ops.ANCHOR), ops.label_match(label, mode), max_row)


ANCHORS_CTE = CELLS_CTE + """,
anchors AS (SELECT file_id, sheet_idx, r, c, norm AS norm_text FROM pc
            WHERE norm <> '' AND norm = 'TOTAL GLP')"""

FIND_LABEL_ANCHORS_SQL = f"WITH {ANCHORS_CTE}\nSELECT * FROM anchors"


def numbers_right_of_labels(spark: SparkSession, folder: str, k: int = 2, span: int = 12,
                            label: str = DEFAULT_LABEL, mode: str = DEFAULT_MODE) -> DataFrame:
    """The first k numbers right of each anchor cell."""
    prepared = _prepared(spark, folder, ops.SHEET_ROW)
    anchors = ops.find_anchors(prepared, ops.label_match(label, mode))
    return ops.numbers_right(anchors, prepared, k, span)


NUMBERS_RIGHT_OF_LABELS_SQL = f"""WITH {ANCHORS_CTE}
SELECT * FROM (
  SELECT a.file_id, a.sheet_idx, a.r, a.c,
    CAST(row_number() OVER (PARTITION BY a.file_id, a.sheet_idx, a.r, a.c ORDER BY v.c) AS INTEGER)
      AS ordinal, v.c AS value_c, v.value
  FROM anchors a JOIN pc v ON v.file_id = a.file_id AND v.sheet_idx = a.sheet_idx
    AND v.r = a.r AND v.c > a.c AND v.c <= a.c + 12 AND v.value IS NOT NULL)
WHERE ordinal <= 2"""


def value_right_of_labels(spark: SparkSession, folder: str, span: int = 8,
                          label: str = DEFAULT_LABEL, mode: str = DEFAULT_MODE) -> DataFrame:
    """The first non-blank cell right of each anchor cell."""
    prepared = _prepared(spark, folder, ops.SHEET_ROW)
    anchors = ops.find_anchors(prepared, ops.label_match(label, mode))
    return ops.value_right(anchors, prepared, span).select(
        *ops.ANCHOR, "value_c", "kind", "text", "num", "ts")


VALUE_RIGHT_OF_LABELS_SQL = f"""WITH {ANCHORS_CTE}
SELECT a.file_id, a.sheet_idx, a.r, a.c, v.c AS value_c, v.kind, v.text, v.num, v.ts
FROM anchors a JOIN pc v ON v.file_id = a.file_id AND v.sheet_idx = a.sheet_idx
  AND v.r = a.r AND v.c > a.c AND v.c <= a.c + 8 AND NOT v.blank
QUALIFY row_number() OVER (PARTITION BY a.file_id, a.sheet_idx, a.r, a.c ORDER BY v.c) = 1"""


def classify_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel of each sheet from the phrases in its text."""
    return ops.classify_sheets(_prepared(spark, folder))


CLASSIFY_SHEETS_SQL = f"WITH {SHEETS_CTE}\nSELECT file_id, sheet_idx, product FROM prod"


def sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Business date of each sheet."""
    return ops.sheet_dates(_prepared(spark, folder))


SHEET_DATES_SQL = f"WITH {SHEETS_CTE}\nSELECT * FROM dates"


def sheet_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price of each sheet."""
    return ops.sheet_prices(_prepared(spark, folder))


SHEET_PRICES_SQL = f"WITH {SHEETS_CTE}\nSELECT * FROM prices"


def sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total volume and revenue of each sheet."""
    return ops.sheet_totals(_prepared(spark, folder)).select(
        "file_id", "sheet_idx", "total_r", "volume", "revenue")


SHEET_TOTALS_SQL = f"WITH {SHEETS_CTE}\nSELECT * FROM totals"


def sheet_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and revenue per payment method of each sheet's summary block."""
    return ops.sheet_payments(_prepared(spark, folder))


SHEET_PAYMENTS_SQL = f"""WITH {SHEETS_CTE}
SELECT * FROM payments WHERE pay_vol IS NOT NULL OR pay_rev IS NOT NULL"""


def sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory-control sales of each sheet."""
    return ops.sheet_inventory(_prepared(spark, folder))


SHEET_INVENTORY_SQL = f"WITH {SHEETS_CTE}\nSELECT * FROM inventory"


def sheet_records(spark: SparkSession, folder: str) -> DataFrame:
    """One daily record per usable sheet."""
    return ops.sheet_records(_prepared(spark, folder), Archive(spark, folder).report_files)


_PAY_SELECT = ",\n  ".join(
    (f"CAST(NULL AS DOUBLE) AS pay_{m}_{s}" if m in ("tarjeta_marti", "tickets") else
     f"max(y.pay_{'vol' if s == 'vol' else 'rev'}) FILTER (WHERE y.method = '{m}') AS pay_{m}_{s}")
    for m in PAY_METHODS for s in ("vol", "rev"))

SHEET_RECORDS_SQL = f"""WITH {SHEETS_CTE},
wide AS (
  SELECT p.file_id, p.sheet_idx,
  {_PAY_SELECT}
  FROM prod p JOIN payments y USING (file_id, sheet_idx) GROUP BY p.file_id, p.sheet_idx
)
SELECT p.file_id, p.sheet_idx, d.date, p.product, t.volume, t.revenue, pr.price,
  CAST(NULL AS DOUBLE) AS volume_neto, CAST(NULL AS DOUBLE) AS revenue_neto,
  {", ".join(f"w.pay_{m}_{s}" for m in PAY_METHODS for s in ("vol", "rev"))},
  i.inv_ventas, f.source_file, p.source_sheet,
  lower(regexp_extract(f.source_file, '\\.([^.]*)$', 1)) AS source_ext
FROM prod p
JOIN dates d USING (file_id, sheet_idx)
JOIN totals t USING (file_id, sheet_idx)
LEFT JOIN prices pr USING (file_id, sheet_idx)
LEFT JOIN wide w USING (file_id, sheet_idx)
LEFT JOIN inventory i USING (file_id, sheet_idx)
JOIN report_files f ON f.file_id = p.file_id
WHERE p.n_rows >= 6 AND p.product IS NOT NULL"""
