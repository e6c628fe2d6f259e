"""Incremental ingestion: which report files to parse, and bookkeeping of what was parsed.

A report tree is laid out ``<YYYY-MM>/<DD>/<file>`` or ``<YYYY-MM>/<file>``. The folder says
when a file arrived; the business date lives inside the file. Only files whose size and
modification time changed since the manifest was written (or that failed last time) are
parsed again; every decision below is made on file metadata alone, so file contents are read
only for files that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.schemas import FILE_COLUMNS, MEASURES

_MONTH_FOLDER = r"^\d{4}-\d{2}"


def _path(col: str = "source_file") -> F.Column:
    return F.regexp_replace(F.col(col), r"\\", "/")


def file_extension(col: str = "source_file") -> F.Column:
    """Lower-cased text after the last '.' of a path (empty when there is none)."""
    return F.lower(F.regexp_extract(F.col(col), r"\.([^.]*)$", 1))


def file_metadata(report_files: DataFrame) -> DataFrame:
    """Every listed file with its lower-case extension, signature (``<size>-<whole epoch
    seconds of mtime>``), folder month (the first path segment's ``YYYY-MM``, null when that is
    not a real month) and folder day (the second segment when all digits, else 0), plus the
    path's segment count and first segment. Backslashes count as slashes."""
    segs = F.split(_path(), "/")
    n = F.size(segs)
    first, second = F.get(segs, 0), F.get(segs, 1)
    ym = F.substring(first, 1, 7)
    folder_ym = F.when((F.length(first) >= 7) & (F.substring(first, 5, 1) == "-") &
                       ym.rlike(r"^\d{4}-(0[1-9]|1[0-2])$"), ym)
    folder_day = F.when((n == 3) & second.rlike(r"^\d+$"),
                        F.coalesce(second.try_cast("int"), F.lit(0))).otherwise(F.lit(0))
    return report_files.select(
        "file_id", "station_id", "source_file", file_extension().alias("source_ext"), "size",
        "mtime", F.concat_ws("-", F.col("size").cast("string"),
                             F.unix_seconds("mtime").cast("string")).alias("sig"),
        folder_ym.alias("folder_ym"), folder_day.cast("int").alias("folder_day"),
        n.alias("_segments"), first.alias("_first"))


def scan_reports(report_files: DataFrame,
                 extensions: list[str] = profile.REPORT_EXTENSIONS) -> DataFrame:
    """Eligible report files with extension, signature, folder month and folder day.

    Eligible: two or three path segments, a ``YYYY-MM`` first segment (so never one starting
    with '_' or '.'), and a known extension in any case.
    """
    meta = file_metadata(report_files)
    eligible = (F.col("_segments").isin(2, 3) & F.col("_first").rlike(_MONTH_FOLDER) &
                F.col("source_ext").isin(*extensions))
    return meta.where(eligible).select(*FILE_COLUMNS)


def scope_reports(files: DataFrame, recent: int | None = profile.RECENT_FOLDERS,
                  months: list[str] | None = None) -> DataFrame:
    """Files of the ``recent`` latest month folders of each station, or of listed months.

    The ranking runs on the distinct (station, month) pairs, not on the files, so a station
    holding a large share of all files does not concentrate work in one task.
    """
    dated = files.where(F.col("folder_ym").isNotNull())
    if recent is None:
        return dated.where(F.col("folder_ym").isin(*(months or []))).select(*FILE_COLUMNS)
    pairs = dated.select("station_id", "folder_ym").distinct()
    w = Window.partitionBy("station_id").orderBy(F.col("folder_ym").desc())
    chosen = pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= recent)
    return (dated.join(chosen.drop("_rank"), ["station_id", "folder_ym"], "left_semi")
            .select(*FILE_COLUMNS))


def changed_files(files: DataFrame, manifest: DataFrame, rebuild: bool = False) -> DataFrame:
    """Files to parse, with the reason: new, changed, retry (failed last time) or rebuild."""
    if rebuild:
        return files.select(*FILE_COLUMNS, F.lit("rebuild").alias("reason"))
    m = manifest.select("file_id", F.col("sig").alias("_msig"), F.col("error").alias("_merr"),
                        F.lit(True).alias("_known"))
    reason = (F.when(F.col("_known").isNull(), "new")
               .when(F.col("_msig") != F.col("sig"), "changed")
               .when(F.col("_merr").isNotNull(), "retry"))
    return (files.join(m, "file_id", "left")
            .select(*FILE_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def distinct_stored(stored: DataFrame) -> DataFrame:
    """Stored records with NaN read as null, copies counted once."""
    return stored.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
                           if c in MEASURES else F.col(c) for c in stored.columns]).distinct()


def prune_deleted(manifest: DataFrame, stored: DataFrame, report_files: DataFrame) -> DataFrame:
    """Manifest entries (and their stored record count) whose file no longer exists."""
    gone = manifest.join(report_files.select("file_id"), "file_id", "left_anti")
    counts = (distinct_stored(stored).join(gone.select("file_id"), "file_id", "left_semi")
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_stored")))
    return (gone.join(counts, "file_id", "left")
            .select("file_id", "source_file", "n_records",
                    F.coalesce(F.col("n_stored"), F.lit(0)).alias("n_stored")))


def decode_failure_records(failures: DataFrame, report_files: DataFrame) -> DataFrame:
    """Error records, with file provenance, for files or sheets the decoders could not read."""
    files = report_files.select("file_id", "source_file", file_extension().alias("source_ext"),
                                "mtime")
    return (failures.select("file_id", "sheet_idx", "error").distinct()
            .join(files, "file_id", "inner")
            .select("file_id", "sheet_idx", "source_file", "source_ext", "mtime", "error"))


def whole_file_errors(failures: DataFrame) -> DataFrame:
    """The first (by text) whole-file decoder error of each file."""
    return (failures.where(F.col("sheet_idx").isNull())
            .groupBy("file_id").agg(F.min("error").alias("error")))


def manifest_update(files: DataFrame, stored: DataFrame, failures: DataFrame) -> DataFrame:
    """The manifest a run leaves: signature, good record count and whole-file error."""
    good = (distinct_stored(stored.where(F.col("error").isNull()))
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records")))
    return (files.select("file_id", "sig")
            .join(good, "file_id", "left")
            .join(whole_file_errors(failures), "file_id", "left")
            .select("file_id", "sig", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                    "error"))


def refresh_actions(files: DataFrame, manifest: DataFrame, rebuild: bool = False) -> DataFrame:
    """What a run over the whole report tree does with each file that it lists or knew before: the
    reason to extract it (see :func:`changed_files`), ``forgotten`` if it is gone, or ``kept``."""
    extract = changed_files(files, manifest, rebuild).withColumnRenamed("reason", "action")
    rest = (manifest.select("file_id").join(extract.select("file_id"), "file_id", "left_anti")
            .join(files, "file_id", "left"))
    known = F.when(F.col("sig").isNull(), "forgotten").otherwise("kept").alias("action")
    return extract.unionByName(rest.select(*FILE_COLUMNS, known))


def refresh_report(actions: DataFrame, store: DataFrame, failures: DataFrame) -> DataFrame:
    """Every file's action, signature, number of good records in ``store`` and, if it was extracted,
    whole-file error."""
    counts = (distinct_stored(store.where(F.col("error").isNull()))
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records")))
    extracted = ~F.col("action").isin("kept", "forgotten")
    return (actions.join(counts, "file_id", "left").join(whole_file_errors(failures), "file_id", "left")
            .select("file_id", "action", "sig", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                    F.when(extracted, F.col("error")).alias("error")))
