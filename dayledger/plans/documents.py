"""Document extraction jobs over an archive folder's decoded PDF pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators import documents as ops
from dayledger.plans.cellsql import fold_sql, text_date_sql
from dayledger.schemas import PAY_METHODS
from dayledger.sources.archive import Archive


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.document_text(Archive(spark, folder).document_pages)


def document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Folded text of every PDF report, pages in order."""
    return _docs(spark, folder)


_NUM = r"([0-9,]+\.?[0-9]*)"


def _pair(label: str) -> str:
    return label + r"\s+" + _NUM + r"\s*GLS\s*RD\$?\s*" + _NUM


def _amount(pattern: str, idx: int) -> str:
    return f"TRY_CAST(replace(regexp_extract(doc, '{pattern}', {idx}), ',', '') AS DOUBLE)"


def _date_after(label: str) -> str:
    found = f"regexp_extract(doc, '{label}\\s+([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2,4}})', 1)"
    return text_date_sql(f"nullif({found}, '')")


_METER = r"\bTOTAL\s+" + _NUM + r"\s+" + _NUM
_PAY_LABELS = {"efectivo": "EFECTIVO", "tarjeta": "LOTES DE TARJETAS", "bonogas": "BONOGAS",
               "tarjeta_marti": "TARJETA MARTI", "tickets": "TICKETS"}

# Folded document text and every reading taken from it.
DOCS_CTE = f"""
docs AS (
  SELECT file_id, {fold_sql("string_agg(text, chr(10) ORDER BY page_no)")} AS doc
  FROM (SELECT DISTINCT file_id, page_no, text FROM document_pages) GROUP BY file_id
),
readings AS (
  SELECT file_id, doc,
    CASE WHEN contains(doc, 'PRODUCTO PRINCIPAL GLP') OR contains(doc, 'RESUMEN DE VENTAS GLP')
      THEN 'GLP' WHEN contains(doc, 'GNL') OR contains(doc, 'NATURAL') THEN 'GNV'
      ELSE 'GLP' END AS product,
    coalesce({_date_after("FINALIZACION")}, {_date_after("HORA DE INICIO")}) AS date,
    regexp_matches(doc, '{_pair("VENTAS BRUTAS")}') AS gross,
    {_amount(_pair("VENTAS BRUTAS"), 1)} AS volume,
    {_amount(_pair("VENTAS BRUTAS"), 2)} AS revenue,
    {_amount("PRECIO" + r"\s+" + _NUM, 1)} AS price,
    {_amount(_pair("VENTAS NETAS"), 1)} AS volume_neto,
    {_amount(_pair("VENTAS NETAS"), 2)} AS revenue_neto,
    {_amount("VENTA TOTAL" + r"\s+" + _NUM, 1)} AS fb_volume,
    TRY_CAST(replace(regexp_extract_all(doc, '{_METER}', 2)[-1], ',', '') AS DOUBLE) AS fb_revenue,
    {", ".join(f"CASE WHEN regexp_matches(doc, '{_pair(lbl)}') THEN {_amount(_pair(lbl), 1)} END AS pay_{m}_vol, "
               f"CASE WHEN regexp_matches(doc, '{_pair(lbl)}') THEN {_amount(_pair(lbl), 2)} END AS pay_{m}_rev, "
               f"regexp_matches(doc, '{_pair(lbl)}') AS has_{m}"
               for m, lbl in _PAY_LABELS.items())}
  FROM docs
)"""

DOCUMENT_TEXT_SQL = f"WITH {DOCS_CTE}\nSELECT file_id, doc FROM docs"


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel of each PDF report."""
    return ops.classify_documents(_docs(spark, folder))


CLASSIFY_DOCUMENTS_SQL = f"WITH {DOCS_CTE}\nSELECT file_id, product FROM readings"


def document_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Business date of each PDF report."""
    return ops.document_dates(_docs(spark, folder))


DOCUMENT_DATES_SQL = f"WITH {DOCS_CTE}\nSELECT file_id, date FROM readings WHERE date IS NOT NULL"


def document_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net amounts and price of each PDF report."""
    return ops.document_amounts(_docs(spark, folder))


DOCUMENT_AMOUNTS_SQL = f"""WITH {DOCS_CTE}
SELECT file_id, volume, revenue, price, volume_neto, revenue_neto FROM readings"""


def document_fallback_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback totals of PDF reports without a gross sales line."""
    return ops.document_fallback_totals(_docs(spark, folder))


DOCUMENT_FALLBACK_TOTALS_SQL = f"""WITH {DOCS_CTE}
SELECT file_id, fb_volume AS volume, fb_revenue AS revenue FROM readings WHERE NOT gross"""


def document_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and revenue per payment method printed in each PDF report."""
    return ops.document_payments(_docs(spark, folder))


DOCUMENT_PAYMENTS_SQL = f"WITH {DOCS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT file_id, '{m}' AS method, pay_{m}_vol AS pay_vol, pay_{m}_rev AS pay_rev "
    f"FROM readings WHERE has_{m}" for m in _PAY_LABELS)


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """One daily record per usable PDF report."""
    return ops.document_records(_docs(spark, folder), Archive(spark, folder).report_files)


_DOC_PAY = ", ".join(f"r.pay_{m}_{p}" if m in _PAY_LABELS else f"CAST(NULL AS DOUBLE) AS pay_{m}_{p}"
                     for m in PAY_METHODS for p in ("vol", "rev"))

DOCUMENT_RECORDS_SQL = f"""WITH {DOCS_CTE}
SELECT * FROM (
  SELECT r.file_id, r.date, r.product,
    CASE WHEN r.gross THEN r.volume ELSE r.fb_volume END AS volume,
    CASE WHEN r.gross THEN r.revenue ELSE r.fb_revenue END AS revenue,
    r.price, r.volume_neto, r.revenue_neto, {_DOC_PAY}, CAST(NULL AS DOUBLE) AS inv_ventas,
    f.source_file, lower(regexp_extract(f.source_file, '\\.([^.]*)$', 1)) AS source_ext
  FROM readings r JOIN report_files f ON f.file_id = r.file_id
) WHERE date IS NOT NULL AND volume IS NOT NULL"""
