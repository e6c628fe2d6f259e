"""Audit jobs: a stratified sample of daily rows beside the raw evidence it was read from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dayledger import profile
from dayledger.operators import audit as ops
from dayledger.operators.quality import audit_flagged_sample
from dayledger.plans.common import daily_table
from dayledger.session import new_table_path
from dayledger.sources.archive import Archive
from dayledger.sources.outputs import stored

PROVENANCE = ["file_id", "sheet_idx", "source_sheet", "source_ext", "price"]


def _sample(spark: SparkSession, folder: str, as_of, n: int) -> DataFrame:
    daily = daily_table(spark, folder, as_of, keep_provenance=True)
    return stored(spark, audit_flagged_sample(daily, n, extra=PROVENANCE), "audit-sample")


def audit_evidence(spark: SparkSession, folder: str,
                   as_of: dt.date | str = profile.DEFAULT_AS_OF, n: int = 2) -> DataFrame:
    """Evidence lines (sheet block rows, keyword lines or an error) of each audited row."""
    a = Archive(spark, folder)
    return ops.audit_evidence(_sample(spark, folder, as_of, n), a.sheet_cells,
                              a.document_pages, a.decode_failures)


def audit_bundle(spark: SparkSession, folder: str, as_of: dt.date | str = profile.DEFAULT_AS_OF,
                 n: int = 2, out_dir: str | None = None) -> DataFrame:
    """The audit bundle, one row per sampled row, also written as JSON lines."""
    a = Archive(spark, folder)
    sample = _sample(spark, folder, as_of, n)
    evidence = ops.audit_evidence(sample, a.sheet_cells, a.document_pages, a.decode_failures)
    bundle = stored(spark, ops.audit_bundle(sample, evidence), "audit-bundle")
    (bundle.write.mode("errorifexists").option("ignoreNullFields", False)
     .json(out_dir or new_table_path(spark, "audit-bundle-json")))
    return bundle
