"""Label-anchored extraction of daily records from decoded workbook cells.

Values are found by the labels beside them, not by position, so layouts may drift between
eras. The cell table has one row per non-empty cell ``(file_id, sheet_idx, r, c)``.

Plan shape: readings of single cells spread by cell, so a very large sheet does not load one
task. The lookups beside a label (``numbers_right``, ``value_right``) take cells partitioned by
sheet row (``prepare_cells`` with ``SHEET_ROW``); the join and the ranking after it keep that
partitioning. The sheet-level readings (product, date, price, totals, payments, inventory and
the record) all come from one pass over each sheet's gathered cells
(:mod:`dayledger.operators.sheet_readings`): one shuffle and one scan of the cell table for the
whole record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.dates import cell_date
from dayledger.functions.numbers import cell_number
from dayledger.functions.text import fold_text, is_blank
from dayledger.operators.ingest import file_extension
from dayledger.operators.shaping import optional_rows
from dayledger.operators.sheet_readings import sheet_readings
from dayledger.schemas import PAY_METHODS

SHEET = ["file_id", "sheet_idx"]
SHEET_ROW = ["file_id", "sheet_idx", "r"]
ANCHOR = ["file_id", "sheet_idx", "r", "c"]


def prepare_cells(cells: DataFrame, by: list[str] = SHEET) -> DataFrame:
    """Distinct cells, partitioned by sheet or by other columns ``by``, with their folded text
    (``norm``), number reading (``value``), date reading (``as_date``) and blankness computed once."""
    base = cells.select("file_id", "sheet_idx", "source_sheet", "n_rows", "r", "c", "kind",
                        "text", "num", "ts")
    return with_readings(base.repartition(*by).distinct().withColumn("norm", fold_text(F.col("text"))))


def with_readings(cells: DataFrame) -> DataFrame:
    """Add the number reading, the date reading and the blankness of each cell."""
    kind, text, num, ts = F.col("kind"), F.col("text"), F.col("num"), F.col("ts")
    return (cells.withColumn("value", cell_number(kind, text, num))
            .withColumn("as_date", cell_date(kind, text, num, ts))
            .withColumn("blank", is_blank(text)))


def normalize_cell_text(cells: DataFrame) -> DataFrame:
    return cells.select(*ANCHOR, "text").distinct().select(*ANCHOR, fold_text(F.col("text")).alias("norm_text"))


def coerce_cell_numbers(cells: DataFrame) -> DataFrame:
    value = cell_number(F.col("kind"), F.col("text"), F.col("num"))
    return cells.select(*ANCHOR, "kind", "text", "num").distinct().select(*ANCHOR, value.alias("value"))


def coerce_cell_dates(cells: DataFrame) -> DataFrame:
    value = cell_date(F.col("kind"), F.col("text"), F.col("num"), F.col("ts"))
    return cells.select(*ANCHOR, "kind", "text", "num", "ts").distinct().select(*ANCHOR, value.alias("value"))


def label_match(label: str, mode: str = "equals") -> F.Column:
    """Predicate on folded text: ``equals``, ``prefix`` or ``contains`` a folded label."""
    norm = F.col("norm")
    if mode == "equals":
        return norm == label
    if mode == "prefix":
        return norm.startswith(label)
    if mode == "contains":
        return norm.contains(label)
    raise ValueError(f"unknown label match mode: {mode}")


def find_anchors(prepared: DataFrame, predicate: F.Column, max_row: int | None = None) -> DataFrame:
    """Non-empty cells whose folded text satisfies ``predicate`` (optionally up to a row)."""
    cond = (F.col("norm") != "") & predicate
    if max_row is not None:
        cond = cond & (F.col("r") <= max_row)
    return prepared.where(cond).select(*ANCHOR, F.col("norm").alias("norm_text"))


def _right_of(anchors: DataFrame, prepared: DataFrame, span: int) -> DataFrame:
    """Band join: each anchor with the cells of its row in columns ``c+1 .. c+span``. Cells are read after
    the join, so the many cells that stand beside no anchor are never read."""
    a = anchors.select(*SHEET, "r", "c")
    cells = prepared.select(*SHEET, "r", F.col("c").alias("value_c"), "kind", "text", "num", "ts")
    beside = (a.join(cells, SHEET_ROW, "inner")
              .where((F.col("value_c") > F.col("c")) & (F.col("value_c") <= F.col("c") + span)))
    return with_readings(beside)


def numbers_right(anchors: DataFrame, prepared: DataFrame, k: int = 2,
                  span: int = profile.NUMBER_SPAN) -> DataFrame:
    """The first ``k`` cells right of each anchor (within ``span``) that read as a number."""
    # Cells that are no number add nothing to the count. A filter before it would be moved below the join.
    w = Window.partitionBy(*ANCHOR).orderBy("value_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_right_of(anchors, prepared, span)
            .withColumn("ordinal", F.count("value").over(w).cast("int"))
            .where(F.col("value").isNotNull() & (F.col("ordinal") <= k))
            .select(*ANCHOR, "ordinal", "value_c", "value"))


def value_right(anchors: DataFrame, prepared: DataFrame, span: int = profile.VALUE_SPAN) -> DataFrame:
    """The first non-blank cell of any type right of each anchor, within ``span`` columns."""
    first = F.min_by(F.struct("value_c", "kind", "text", "num", "ts", "value", "as_date"),
                     F.col("value_c"))
    return (_right_of(anchors, prepared, span).where(~F.col("blank"))
            .groupBy(*ANCHOR).agg(first.alias("v"))
            .select(*ANCHOR, "v.*"))


def _rows(readings: DataFrame, cols: list, keep) -> DataFrame:
    return optional_rows(readings, [F.col("file_id"), *cols], keep)


def classify_sheets(prepared: DataFrame) -> DataFrame:
    """Fuel of every sheet with a cell (null when no phrase decides it)."""
    return sheet_readings(prepared).select(*SHEET, "product")


def sheet_dates(prepared: DataFrame) -> DataFrame:
    """Date of each sheet: first date-label anchor whose value reads as a date."""
    return _rows(sheet_readings(prepared), [F.col("sheet_idx"), F.col("date")],
                 lambda r: r["date"].isNotNull())


def sheet_prices(prepared: DataFrame) -> DataFrame:
    """Price of each sheet with a price label: first non-zero value, else the last anchor's."""
    return _rows(sheet_readings(prepared),
                 [F.col("sheet_idx"), F.col("price"), F.col("n_price_anchors").alias("_n")],
                 lambda r: r["_n"] > 0).drop("_n")


def sheet_totals(prepared: DataFrame) -> DataFrame:
    """Total volume and revenue of each classified sheet from the two numbers of its total
    row."""
    return _rows(sheet_readings(prepared),
                 [F.col("sheet_idx"), F.col("total_r"), F.col("volume"), F.col("revenue")],
                 lambda r: r["revenue"].isNotNull())


def sheet_payments(prepared: DataFrame) -> DataFrame:
    """Volume and revenue per payment method of each sheet's summary block; repeated labels
    overwrite field by field in row-major order, and a later missing field keeps the earlier."""
    # The outer form keeps the planner from inferring a filter on the payments array, which
    # would be pushed below the readings and compute them twice.
    return (sheet_readings(prepared)
            .select(*SHEET, F.explode_outer("payments").alias("p"))
            .where(F.col("p").isNotNull())
            .select(*SHEET, "p.method", "p.pay_vol", "p.pay_rev"))


def sheet_inventory(prepared: DataFrame) -> DataFrame:
    """Inventory-control sales: first number right of the first sales label that has one."""
    return _rows(sheet_readings(prepared), [F.col("sheet_idx"), F.col("inv_ventas")],
                 lambda r: r["inv_ventas"].isNotNull())


def sheet_records(prepared: DataFrame, report_files: DataFrame,
                  min_rows: int = profile.MIN_SHEET_ROWS) -> DataFrame:
    """One record per usable sheet: enough rows, a product, a date and both totals."""
    rd = sheet_readings(prepared)
    nothing = F.lit(None).cast("double")

    def pay(m: str, field: str) -> F.Column:
        return F.get(F.filter("payments", lambda e: e["method"] == m), 0)[field]

    pay_cols = [pay(m, f"pay_{s}").alias(f"pay_{m}_{s}") if m in _SHEET_METHODS
                else nothing.alias(f"pay_{m}_{s}") for m in PAY_METHODS for s in ("vol", "rev")]
    rec = _rows(rd, [F.col("sheet_idx"), F.col("date"), F.col("product"), F.col("volume"),
                     F.col("revenue"), F.col("price"), nothing.alias("volume_neto"),
                     nothing.alias("revenue_neto"), *pay_cols, F.col("inv_ventas"),
                     F.col("source_sheet"), F.col("n_rows")],
                lambda r: (r["n_rows"] >= min_rows) & r["product"].isNotNull() &
                r["date"].isNotNull() & r["revenue"].isNotNull())
    files = report_files.select("file_id", "source_file", file_extension().alias("source_ext"))
    return (rec.join(files, "file_id", "inner")
            .select(*SHEET, "date", "product", "volume", "revenue", "price", "volume_neto",
                    "revenue_neto", *[f"pay_{m}_{s}" for m in PAY_METHODS for s in ("vol", "rev")],
                    "inv_ventas", "source_file", "source_sheet", "source_ext"))


_SHEET_METHODS = set(profile.SHEET_PAYMENT_LABELS.values())
