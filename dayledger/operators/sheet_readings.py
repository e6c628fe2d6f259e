"""Every sheet-level reading of a decoded workbook sheet in one pass.

Cells are hash-partitioned by sheet once (in ``prepare_cells``) and gathered by row. Only rows that hold a
label go on to their sheet, with their labels in one sorted array, and every lookup (date and price beside their
labels, the total row, payment lines, inventory sales) is a higher-order function over these. Of the
other rows, a sheet keeps only text that can be part of a product phrase, so a sheet with millions of data
rows stays small. The whole extraction costs one shuffle and one scan of the cell table however many
lookups run.

Readings are staged in successive projections, each reading earlier results as columns, so no
lookup is evaluated twice. Callers keep or drop sheets with ``optional_rows`` so that no filter
is pushed below the projections that compute the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.schemas import PAY_METHODS

SHEET = ["file_id", "sheet_idx"]


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _right_of(by_row: Column, r: Column, c: Column, span: int, keep) -> Column:
    """Cells of row ``r`` in columns ``c+1 .. c+span`` satisfying ``keep``, in column order.

    Only the row's own cells are scanned (``by_row`` maps a row number to its cells)."""
    row = F.try_element_at(by_row, r)
    return F.filter(row, lambda y: (y["c"] > c) & (y["c"] <= c + span) & keep(y))


def _equals(label: str):
    """Predicate on a gathered cell: its folded text equals ``label``."""
    return lambda x: x["norm"] == label


def _contains_any(txt: Column, phrases: list[str]) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | txt.contains(p)
    return cond


def joined_text(texts: Column) -> Column:
    """The texts of ``texts`` (place ``k`` among the sheet's rows with text, and ``t``) in order. Where rows
    were left out between two of them, a line break keeps phrases from matching across the gap."""
    return F.array_join(F.transform(texts, lambda x, i: F.concat(
        F.when(F.get(texts, i - 1)["k"] == x["k"] - 1, "").otherwise("\n"), x["t"])), " ")


def gather_sheets(prepared: DataFrame, is_label, phrases: list[str]) -> DataFrame:
    """One row per sheet: row count, name, the distinct cells that are a label sorted row-major (``cells``), all
    cells of their rows indexed by row number (``by_row``), and the text of all rows that hold a word of
    ``phrases`` (``txt``).

    Rows are gathered first and then sheets; all groupings are keyed by the sheet, so they
    reuse the sheet partitioning of ``prepare_cells`` without another shuffle.
    """
    words = sorted({w for p in phrases for w in p.split()})
    # Labels are told cell by cell, in compiled code, and not by a search through each gathered row.
    prepared = prepared.withColumn("label", is_label(F.struct("norm")))
    cell = F.struct("r", "c", "norm", "value", "as_date", "blank", "label")
    rows = prepared.groupBy(*SHEET, "r").agg(
        F.max("n_rows").alias("n_rows"), F.min("source_sheet").alias("source_sheet"),
        F.sort_array(F.collect_list(cell)).alias("row"), F.bool_or("label").alias("labelled"))
    rows = rows.withColumn("t", F.array_join(F.array_remove("row.norm", ""), " "))
    # The running count passes through a sheet's rows one at a time and holds none of them.
    upto = Window.partitionBy(*SHEET).orderBy("r").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("k", F.sum((F.col("t") != "").cast("long")).over(upto))
    labelled = F.when(F.col("labelled"), F.struct("r", "row"))
    telling = F.when(_contains_any(F.col("t"), words), F.struct("k", "t"))
    return (rows.groupBy(*SHEET).agg(
        F.max("n_rows").alias("n_rows"), F.min("source_sheet").alias("source_sheet"),
        F.sort_array(F.collect_list(labelled)).alias("rows"), F.sort_array(F.collect_list(telling)).alias("texts"))
        .select(*SHEET, "n_rows", "source_sheet", joined_text(F.col("texts")).alias("txt"),
                F.flatten(F.transform("rows", lambda x: F.filter(x["row"], lambda y: y["label"]))).alias("cells"),
                F.map_from_entries("rows").alias("by_row")))


def sheet_readings(prepared: DataFrame,
                   gnv_phrases: list[str] = profile.SHEET_GNV_PHRASES,
                   glp_phrases: list[str] = profile.SHEET_GLP_PHRASES,
                   glp_pair: list[str] = profile.SHEET_GLP_PHRASE_PAIR,
                   header: str = profile.SUMMARY_HEADER,
                   total_labels: dict[str, str] = profile.TOTAL_LABELS,
                   generic_total: str = profile.GENERIC_TOTAL,
                   rows_below: int = profile.TOTAL_SEARCH_ROWS,
                   slack: int = profile.BLOCK_COLUMN_SLACK,
                   number_span: int = profile.NUMBER_SPAN, value_span: int = profile.VALUE_SPAN,
                   inventory_span: int = profile.INVENTORY_SPAN,
                   date_prefix: str = profile.DATE_LABEL_PREFIX,
                   price_prefix: str = profile.PRICE_LABEL_PREFIX,
                   inventory_label: str = profile.INVENTORY_SALES_LABEL,
                   payment_labels: dict[str, str] = profile.SHEET_PAYMENT_LABELS) -> DataFrame:
    """Per sheet: ``product``, ``date``, ``n_price_anchors``, ``price``, ``total_r``,
    ``volume``, ``revenue`` (both null unless the total row has two numbers), ``payments``
    (array of method, volume, revenue) and ``inv_ventas``."""
    cells, by_row = F.col("cells"), F.col("by_row")
    method_of = F.create_map(*[F.lit(x) for kv in payment_labels.items() for x in kv])

    def method(x):
        return F.try_element_at(method_of, F.trim(F.rtrim(x["norm"], F.lit(":"))))

    def is_label(x):
        return (x["norm"].contains(header) | x["norm"].startswith(date_prefix) | x["norm"].startswith(price_prefix)
                | x["norm"].isin(inventory_label, generic_total, *total_labels.values()) | method(x).isNotNull())

    # Stage 1: the sheet's text for phrase detection and its label cells.
    s1 = gather_sheets(prepared, is_label, [*gnv_phrases, *glp_phrases, *glp_pair]).select(
        *SHEET, "n_rows", "source_sheet", "cells", "by_row", "txt",
        _first(F.filter(cells, lambda x: x["norm"].contains(header))).alias("head"),
        F.filter(cells, lambda x: x["norm"].startswith(date_prefix)).alias("date_anchors"),
        F.filter(cells, lambda x: x["norm"].startswith(price_prefix)).alias("price_anchors"),
        F.filter(cells, lambda x: x["norm"] == inventory_label).alias("inv_anchors"),
        *[_first(F.filter(cells, _equals(lbl))).alias(f"total_{p}")
          for p, lbl in total_labels.items()])
    txt = F.col("txt")
    pair = F.lit(True)
    for p in glp_pair:
        pair = pair & txt.contains(p)
    product = (F.when(_contains_any(txt, gnv_phrases), "GNV")
                .when(_contains_any(txt, glp_phrases) | pair, "GLP"))
    r0, c0 = F.col("head.r"), F.col("head.c")
    generic = F.array_min(F.transform(
        F.filter(cells, lambda x: (x["norm"] == generic_total) & (x["r"] >= r0 + 1) &
                 (x["r"] <= r0 + rows_below) & (F.abs(x["c"] - c0) <= slack)),
        lambda x: F.struct(x["r"].alias("r"), F.abs(x["c"] - c0).alias("d"), x["c"].alias("c"))))

    def value_after(a, span, keep):
        return _first(_right_of(by_row, a["r"], a["c"], span, keep))

    def nonblank(y):
        return ~y["blank"]

    def has_value(y):
        return y["value"].isNotNull()
    # Stage 2: product, the total label cell, and the readings beside date, price and
    # inventory labels.
    s2 = s1.select(
        *SHEET, "n_rows", "source_sheet", "cells", "by_row", product.alias("product"),
        F.col("head.r").alias("r0"), F.col("head.c").alias("c0"),
        F.size("price_anchors").alias("n_price_anchors"),
        _first(F.filter(F.transform("date_anchors",
                                    lambda a: value_after(a, value_span, nonblank)["as_date"]),
                        lambda d: d.isNotNull())).alias("date"),
        F.transform("price_anchors",
                    lambda a: value_after(a, value_span, nonblank)["value"]).alias("price_vals"),
        _first(F.filter(F.transform("inv_anchors",
                                    lambda a: value_after(a, inventory_span, has_value)["value"]),
                        lambda v: v.isNotNull())).alias("inv_ventas"),
        F.when(product.isNotNull(), F.coalesce(
            *[F.when((product == p) & F.col(f"total_{p}").isNotNull(),
                     F.struct(F.col(f"total_{p}.r").alias("r"),
                                            F.col(f"total_{p}.c").alias("c")))
              for p in total_labels],
            F.struct(generic["r"].alias("r"), generic["c"].alias("c")))).alias("tot"))
    pv = F.col("price_vals")
    price = F.coalesce(_first(F.filter(pv, lambda v: v.isNotNull() & (v != 0))),
                       F.try_element_at(pv, F.lit(-1)))
    tr, tc = F.col("tot.r"), F.col("tot.c")
    # Stage 3: the two numbers of the total row, and every payment line of the block.
    block = F.filter(cells, lambda x: (x["norm"] != "") & (x["r"] > F.col("r0")) &
                     (x["r"] < tr) & (F.abs(x["c"] - F.col("c0")) <= slack) &
                     method(x).isNotNull())
    lines = F.transform(block, lambda x: F.struct(
        method(x).alias("m"),
        F.slice(_right_of(by_row, x["r"], x["c"], number_span, has_value), 1, 2).alias("n")))
    s3 = s2.select(
        *SHEET, "n_rows", "source_sheet", "product", "date", "n_price_anchors",
        price.alias("price"), "inv_ventas", tr.alias("total_r"),
        F.slice(_right_of(by_row, tr, tc, number_span, has_value), 1, 2).alias("tot_nums"),
        F.when(F.col("r0").isNotNull(), lines).alias("lines"))
    two = F.size("tot_nums") == 2
    nums = F.col("tot_nums")

    def last_of(method: str, i: int) -> Column:
        vals = F.transform(F.filter("lines", lambda ln: ln["m"] == method),
                           lambda ln: F.get(ln["n"], i)["value"])
        return F.try_element_at(F.filter(vals, lambda v: v.isNotNull()), F.lit(-1))

    methods = sorted(set(payment_labels.values()), key=PAY_METHODS.index)
    payments = F.filter(
        F.array(*[F.struct(F.lit(m).alias("method"), last_of(m, 0).alias("pay_vol"),
                           last_of(m, 1).alias("pay_rev")) for m in methods]),
        lambda e: e["pay_vol"].isNotNull() | e["pay_rev"].isNotNull())
    return s3.select(
        *SHEET, "n_rows", "source_sheet", "product", "date", "n_price_anchors", "price",
        F.when(two, F.col("total_r")).alias("total_r"),
        F.when(two, F.get(nums, 0)["value"]).alias("volume"),
        F.when(two, F.get(nums, 1)["value"]).alias("revenue"),
        F.when(two, payments).alias("payments"), "inv_ventas")
