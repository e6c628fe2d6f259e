"""From decoded report content to stored records, and keeping the record store current.

``extract_reports`` routes each eligible file's decoded content to the extractor for its
kind (workbook cells or document pages) and turns decoder failures into error records, then
attaches the file's provenance once. ``upsert_file_records`` replaces all records of changed
files in a record store and ``manifest_after`` records what was parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.operators import documents, sheets
from dayledger.schemas import EXTRACTED_COLUMNS, MEASURES, RECORD_COLUMNS

def restrict_to(content: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Rows of decoded content (cells, pages or failures) belonging to the listed files."""
    return content.join(file_ids.select("file_id"), "file_id", "left_semi")


def failure_records(failures: DataFrame, files: DataFrame) -> DataFrame:
    """One error record per distinct decoder failure of a listed file.

    A whole-file failure has a null ``sheet_idx``; a sheet failure names its sheet.
    """
    f = files.select("file_id", "source_file", "source_ext")
    return (failures.select("file_id", "sheet_idx", "error").distinct()
            .join(f, "file_id", "inner")
            .select("file_id", "sheet_idx", F.lit(None).cast("date").alias("date"),
                    F.lit(None).cast("string").alias("product"),
                    *[F.lit(None).cast("double").alias(c) for c in MEASURES],
                    "source_file", F.lit(None).cast("string").alias("source_sheet"),
                    "source_ext", "error"))


def extract_reports(files: DataFrame, cells: DataFrame, pages: DataFrame,
                    failures: DataFrame) -> DataFrame:
    """Records of the given files (``scan_reports`` columns), in the stored-record layout.

    Workbook cells go through sheet extraction and document pages through document
    extraction; files whose decoder failed get error records. Content of files outside
    ``files`` is ignored.
    """
    ids = files.select("file_id")
    f = files.select("file_id", "source_file", "source_ext")
    from_sheets = sheets.sheet_records(sheets.prepare_cells(restrict_to(cells, ids)), f)
    from_docs = documents.document_records(
        documents.document_text(restrict_to(pages, ids)), f).select(
            "file_id", F.lit(None).cast("int").alias("sheet_idx"), "date", "product",
            *MEASURES, "source_file", F.lit(None).cast("string").alias("source_sheet"),
            "source_ext")
    good = (from_sheets.select(*EXTRACTED_COLUMNS)
            .unionByName(from_docs.select(*EXTRACTED_COLUMNS))
            .withColumn("error", F.lit(None).cast("string")))
    errors = failure_records(restrict_to(failures, ids), f)
    provenance = files.select("file_id", "mtime", "folder_ym", "folder_day")
    return (good.unionByName(errors).join(provenance, "file_id", "inner")
            .select(*RECORD_COLUMNS))


def upsert_file_records(stored: DataFrame, changed: DataFrame, fresh: DataFrame) -> DataFrame:
    """The record store after a run: every record of a changed file is replaced by its fresh
    records (even when there are none now); all other history is kept."""
    kept = stored.join(changed.select("file_id"), "file_id", "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(fresh.select(*RECORD_COLUMNS))


def manifest_after(manifest: DataFrame, changed: DataFrame, fresh: DataFrame,
                   parsed_at) -> DataFrame:
    """The manifest after a run: entries of changed files are rewritten with their new
    signature, count of good records and whole-file error; other entries are kept."""
    good = (fresh.where(F.col("error").isNull()).groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_records")))
    whole_file_error = (fresh.where(F.col("error").isNotNull() & F.col("sheet_idx").isNull())
                        .groupBy("file_id").agg(F.min("error").alias("error")))
    rewritten = (changed.select("file_id", "source_file", "sig")
                 .join(good, "file_id", "left").join(whole_file_error, "file_id", "left")
                 .select("file_id", "source_file", "sig",
                         F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                         "error", F.lit(parsed_at).cast("timestamp").alias("parsed_at")))
    kept = manifest.join(changed.select("file_id"), "file_id", "left_anti").select(
        "file_id", "source_file", "sig", "n_records", "error", "parsed_at")
    return kept.unionByName(rewritten)


COMPARED = ["date", "product", "volume", "revenue", "price"]


def changed_records(stored: DataFrame, fresh: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Records that are only in ``stored`` (lost), only in ``fresh`` (gained) or in both with another date,
    product or figure (altered), with the values of both sides.

    Records match on file and sheet; those of documents have no sheet. Figures less than ``tolerance``
    apart are equal.
    """
    def side(records: DataFrame, name: str) -> DataFrame:
        return records.select(F.col("file_id").alias(f"file_{name}"), F.col("sheet_idx").alias(f"sheet_{name}"),
                              *[F.col(c).alias(f"{c}_{name}") for c in COMPARED])

    def same(c: str) -> F.Column:
        a, b = F.col(f"{c}_stored"), F.col(f"{c}_fresh")
        return F.coalesce(F.abs(a - b) < tolerance, a.isNull() & b.isNull()) if c in MEASURES \
            else a.eqNullSafe(b)

    pairs = side(stored, "stored").join(
        side(fresh, "fresh"), (F.col("file_stored") == F.col("file_fresh"))
        & F.col("sheet_stored").eqNullSafe(F.col("sheet_fresh")), "full")
    altered = ~same(COMPARED[0])
    for c in COMPARED[1:]:
        altered |= ~same(c)
    change = (F.when(F.col("file_fresh").isNull(), "lost").when(F.col("file_stored").isNull(), "gained")
              .when(altered, "altered"))
    return pairs.select(F.coalesce("file_stored", "file_fresh").alias("file_id"),
                        F.coalesce("sheet_stored", "sheet_fresh").alias("sheet_idx"), change.alias("change"),
                        *[f"{c}_{name}" for c in COMPARED for name in ("stored", "fresh")]
                        ).where("change IS NOT NULL")
