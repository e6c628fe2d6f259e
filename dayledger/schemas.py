"""Column layouts shared by the jobs."""

from __future__ import annotations

# Payment methods of a daily record, in published column order.
PAY_METHODS = ["efectivo", "tarjeta", "tarjeta_marti", "bonogas", "credito", "prepago",
               "tickets", "otros"]

PAY_COLUMNS = [f"pay_{m}_{part}" for m in PAY_METHODS for part in ("vol", "rev")]
PAY_VOL_COLUMNS = [f"pay_{m}_vol" for m in PAY_METHODS]
PAY_REV_COLUMNS = [f"pay_{m}_rev" for m in PAY_METHODS]

# Measures of an extracted record; all doubles.
MEASURES = ["volume", "revenue", "price", "volume_neto", "revenue_neto", *PAY_COLUMNS,
            "inv_ventas"]

# A stored record as kept in the parse cache.
RECORD_COLUMNS = ["file_id", "sheet_idx", "date", "product", *MEASURES, "source_file",
                  "source_sheet", "source_ext", "mtime", "folder_ym", "folder_day", "error"]

SERIES = ["station_id", "product"]
DAY_KEY = ["station_id", "product", "date"]

# The consolidated daily table, one row per series and date.
DAILY_COLUMNS = ["station_id", "product", "date", "volume", "revenue", "price", "implied_price",
                 "volume_neto", "revenue_neto", *PAY_COLUMNS, "inv_ventas", "n_sources",
                 "src_spread_pct", "flags", "source_file", "source_sheet", "source_ext"]

# The review file of errors and flagged days.
ANOMALY_COLUMNS = ["station_id", "product", "date", "volume", "revenue", "price", "flags",
                   "n_sources", "src_spread_pct", "source_file", "error"]

# Columns of an eligible report file.
FILE_COLUMNS = ["file_id", "station_id", "source_file", "source_ext", "size", "mtime", "sig",
                "folder_ym", "folder_day"]

# Extracted record as produced from sheets or documents, before provenance from the file list.
EXTRACTED_COLUMNS = ["file_id", "sheet_idx", "date", "product", *MEASURES, "source_file",
                     "source_sheet", "source_ext"]


def daily_schema():
    """Declared types of the published daily columns, for reading the daily CSV back."""
    from pyspark.sql import types as T
    types = {"station_id": T.LongType(), "product": T.StringType(), "date": T.DateType(),
             "n_sources": T.LongType(), "flags": T.StringType(), "source_file": T.StringType(),
             "source_sheet": T.StringType(), "source_ext": T.StringType()}
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in DAILY_COLUMNS])
