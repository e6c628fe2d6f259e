"""Raw evidence beside audited daily rows, for checking extraction by eye.

For a sampled row whose winner came from a workbook, the evidence is the top-left block of
its sheet (the named sheet, else the file's first sheet), one line per sheet row. For a PDF
report it is every line of the report text that holds a label which the extraction reads. A source that
cannot be read gives an error line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.text import fold_text
from dayledger.operators.joins import null_safe_join

SAMPLE_KEY = ["kind", "station_id", "product", "date"]
EVIDENCE_COLUMNS = [*SAMPLE_KEY, "source_file", "evidence", "page_no", "line_no",
                    "line"]


def sheet_evidence(sample: DataFrame, cells: DataFrame, rows: int = profile.EVIDENCE_ROWS,
                   cols: int = profile.EVIDENCE_COLS) -> DataFrame:
    """Top-left ``rows`` x ``cols`` cells of each sampled sheet, one line per row."""
    wanted = (sample.where(F.col("source_ext") != "pdf")
              .select(*SAMPLE_KEY, "file_id", "source_file", "source_sheet"))
    # The sample is small, so cells of other files are left out before anything is shuffled.
    block = (cells.select("file_id", "sheet_idx", "source_sheet", "r", "c", "text")
             .join(wanted.select("file_id", F.col("source_sheet").alias("_want")).distinct(),
                   "file_id", "inner").distinct())
    # The named sheet if the file has it, else the file's first sheet.
    choice = (block.groupBy("file_id", "_want")
              .agg(F.coalesce(F.min(F.when(F.col("source_sheet") == F.col("_want"),
                                           F.col("sheet_idx"))),
                              F.min("sheet_idx")).alias("chosen")))
    lines = (block.join(choice, ["file_id", "_want"])
             .where((F.col("sheet_idx") == F.col("chosen")) & (F.col("r") < rows) & (F.col("c") < cols))
             .groupBy("file_id", "_want", "r")
             .agg(F.map_from_entries(F.collect_list(F.struct("c", "text"))).alias("row")))
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(cols - 1)),
                                    lambda c: F.coalesce(F.col("row")[c], F.lit(""))), " | ")
    return (wanted.join(lines, (wanted.file_id == lines.file_id) &
                        wanted.source_sheet.eqNullSafe(lines._want))
            .select(*[wanted[c] for c in SAMPLE_KEY], wanted.source_file,
                    F.lit("cells").alias("evidence"), F.lit(None).cast("int").alias("page_no"),
                    F.col("r").alias("line_no"),
                    text.alias("line")))


def document_evidence(sample: DataFrame, pages: DataFrame,
                      labels: list[str] = profile.DOC_LABELS) -> DataFrame:
    """Lines of each sampled PDF report that hold a label read by the extraction, by page and line."""
    wanted = (sample.where(F.col("source_ext") == "pdf")
              .select(*SAMPLE_KEY, "file_id", "source_file"))
    lines = (pages.select("file_id", "page_no", "text")
             .join(wanted.select("file_id"), "file_id", "left_semi").distinct()
             .select("file_id", "page_no", F.posexplode(F.split("text", "\n")).alias("line_no", "line")))
    hits = lines.where(fold_text("line").rlike("|".join(map(re.escape, labels))))
    return (wanted.join(hits, "file_id")
            .select(*SAMPLE_KEY, "source_file", F.lit("document").alias("evidence"), "page_no",
                    "line_no", F.trim("line").alias("line")))


def unreadable_evidence(sample: DataFrame, cells: DataFrame, pages: DataFrame,
                        failures: DataFrame) -> DataFrame:
    """An error line for each sampled row whose source has no decoded content."""
    wanted = sample.select(*SAMPLE_KEY, "file_id", "source_file", "source_ext")
    ids = wanted.select("file_id").distinct()
    has = (cells.select("file_id").join(ids, "file_id", "left_semi")
           .unionByName(pages.select("file_id").join(ids, "file_id", "left_semi")).distinct())
    why = (failures.where(F.col("sheet_idx").isNull()).groupBy("file_id")
           .agg(F.min("error").alias("error")))
    return (wanted.join(has, "file_id", "left_anti").join(why, "file_id", "left")
            .select(*SAMPLE_KEY, "source_file", F.lit("error").alias("evidence"),
                    F.lit(None).cast("int").alias("page_no"), F.lit(0).alias("line_no"),
                    F.coalesce("error", F.lit("nothing was decoded")).alias("line")))


def audit_evidence(sample: DataFrame, cells: DataFrame, pages: DataFrame,
                   failures: DataFrame) -> DataFrame:
    """Evidence lines of every sampled row; ``sample`` needs the winner's ``file_id``,
    ``source_sheet`` and ``source_ext`` besides the sample columns."""
    return (sheet_evidence(sample, cells)
            .unionByName(document_evidence(sample, pages))
            .unionByName(unreadable_evidence(sample, cells, pages, failures))
            .select(*EVIDENCE_COLUMNS))


def audit_bundle(sample: DataFrame, evidence: DataFrame) -> DataFrame:
    """One row per sampled row: the figures that were extracted, where they came from, and the quoted
    lines in order."""
    quotes = (evidence.groupBy(*SAMPLE_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("page_no", "line_no", "line"))).alias("quotes")))
    figures = sample.select(*SAMPLE_KEY, "volume", "revenue", "price", "flags", "source_file",
                            "source_sheet")
    return null_safe_join(figures, quotes, SAMPLE_KEY, "left")
