"""Readers for the report archive tables.

An archive folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``stations``        one row per station (series owner)
* ``fuel_products``   product dimension with sanity bounds (a handful of rows)
* ``report_files``    every file found under the station report roots
* ``sheet_cells``     decoded workbook cells, one row per non-empty cell
* ``document_pages``  decoded PDF text, one row per page
* ``decode_failures`` file- and sheet-level decoder failures
* ``parse_manifest``  what the previous run parsed (signature, record count, error)
* ``stored_records``  the previous run's extracted records (the parse cache)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_TABLES = ("stations", "fuel_products", "report_files", "sheet_cells", "document_pages",
                  "decode_failures", "parse_manifest", "stored_records")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One archive table; columns are pruned by the callers' projections."""
    return spark.read.parquet(table_path(folder, name))


class Archive:
    """Lazy handles on the tables of one archive folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @property
    def products(self) -> DataFrame:
        return self.table("fuel_products")

    @property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def document_pages(self) -> DataFrame:
        return self.table("document_pages")

    @property
    def decode_failures(self) -> DataFrame:
        return self.table("decode_failures")

    @property
    def manifest(self) -> DataFrame:
        return self.table("parse_manifest")

    @property
    def stored_records(self) -> DataFrame:
        return self.table("stored_records")
