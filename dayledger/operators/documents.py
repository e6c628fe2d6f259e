"""Label-anchored extraction of daily records from the text of PDF reports.

A report's pages are folded one by one and joined in order (``document_text``); every later step is a
column expression over that one folded string per file, so after the single shuffle that
gathers a file's pages the whole chain runs as narrow, code-generated projections. Amounts are
found by the labels printed before them, e.g. ``VENTAS BRUTAS 6,492.725 gls RD$ 860,935.39``.

A file's pages are bounded by the file itself (a few pages of a daily report), so grouping them
into one row never gathers more than one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.dates import parse_text_date
from dayledger.functions.numbers import comma_number
from dayledger.functions.text import fold_text
from dayledger.operators.ingest import file_extension
from dayledger.operators.shaping import optional_rows
from dayledger.schemas import PAY_METHODS


def pair_pattern(label: str) -> str:
    """``<label> <volume> GLS RD$ <revenue>`` on folded text; groups 1 and 2 are the amounts."""
    return label + profile.DOC_PAIR_TAIL


def document_text(pages: DataFrame) -> DataFrame:
    """One folded text per file: its distinct pages in ``page_no`` order.

    Copies of a page are removed inside the per-file array, so the pages are shuffled once,
    by file. Folding leaves no white space around a page and one space inside, so folded pages joined by a
    space are the same text as the folded whole; pages without text add nothing.
    """
    per_file = pages.groupBy("file_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("page_no", "text")))).alias("p"))
    folded = F.transform("p", lambda x: fold_text(x["text"]))
    return per_file.select("file_id", F.array_join(F.filter(folded, lambda t: t != ""), " ").alias("doc"))


def _contains_any(doc: F.Column, phrases: list[str]) -> F.Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | doc.contains(p)
    return cond


def document_product(doc: F.Column | None = None,
                     glp_phrases: list[str] = profile.DOC_GLP_PHRASES,
                     gnv_words: list[str] = profile.DOC_GNV_WORDS) -> F.Column:
    """GLP when a GLP report heading is present, else GNV on a natural-gas word, else GLP."""
    doc = F.col("doc") if doc is None else doc
    return (F.when(_contains_any(doc, glp_phrases), "GLP")
             .when(_contains_any(doc, gnv_words), "GNV")
             .otherwise("GLP"))


def date_text_after(doc: F.Column, label: str) -> F.Column:
    """The short date at the first place where one follows ``label`` with only white space between, as
    text (null when there is none)."""
    return F.nullif(F.regexp_extract(doc, label + r"\s+" + profile.DOC_DATE, 1), F.lit(""))


def with_date_texts(docs: DataFrame, end_label: str = profile.DOC_END_LABEL,
                    start_label: str = profile.DOC_START_LABEL) -> DataFrame:
    """Adds the date texts printed after the shift end and start labels.

    They are kept as columns so the date parser, which reads its input several times, works on
    a stored value instead of repeating the search over the whole document.
    """
    return docs.select("*", date_text_after(F.col("doc"), end_label).alias("_end_text"),
                       date_text_after(F.col("doc"), start_label).alias("_start_text"))


def document_date() -> F.Column:
    """Business date from the shift end time, else from the shift start time (over the
    columns :func:`with_date_texts` adds)."""
    return F.coalesce(parse_text_date(F.col("_end_text")), parse_text_date(F.col("_start_text")))


def _group(doc: F.Column, pattern: str, idx: int) -> F.Column:
    """Amount in group ``idx`` of the first match (commas removed), null without a match."""
    return comma_number(F.regexp_extract(doc, pattern, idx))


def with_sales_lines(docs: DataFrame, labels: dict[str, str] = profile.DOC_PAYMENT_LABELS) -> DataFrame:
    """Adds the first sales line of each kind (``_gross_line``, ``_net_line`` and one for each payment method,
    empty where none is printed), so that a document is searched once for all figures of a line."""
    kinds = {"gross": profile.DOC_GROSS_LABEL, "net": profile.DOC_NET_LABEL, **labels}
    return docs.select("*", *[F.regexp_extract("doc", pair_pattern(label), 0).alias(f"_{kind}_line")
                              for kind, label in kinds.items()])


def amount_columns() -> list[F.Column]:
    gross, net = pair_pattern(profile.DOC_GROSS_LABEL), pair_pattern(profile.DOC_NET_LABEL)
    return [_group(F.col("_gross_line"), gross, 1).alias("volume"),
            _group(F.col("_gross_line"), gross, 2).alias("revenue"),
            _group(F.col("doc"), profile.DOC_PRICE_LABEL + r"\s+" + profile.DOC_NUMBER, 1).alias("price"),
            _group(F.col("_net_line"), net, 1).alias("volume_neto"),
            _group(F.col("_net_line"), net, 2).alias("revenue_neto")]


def has_gross_line() -> F.Column:
    return F.col("_gross_line") != ""


def fallback_columns(doc: F.Column | None = None) -> list[F.Column]:
    """Total sales volume, and the revenue of the last meter-total line."""
    doc = F.col("doc") if doc is None else doc
    # The label comes first, since a search for fixed text is much faster than one for word starts.
    label = profile.DOC_METER_TOTAL_LABEL
    meter = rf"{label}(?<=\b{label})\s+" + profile.DOC_NUMBER + r"\s+" + profile.DOC_NUMBER
    last_rev = F.try_element_at(F.regexp_extract_all(doc, F.lit(meter), F.lit(2)), F.lit(-1))
    return [_group(doc, profile.DOC_TOTAL_SALES_LABEL + r"\s+" + profile.DOC_NUMBER, 1)
            .alias("fb_volume"),
            comma_number(last_rev).alias("fb_revenue")]


def payment_columns(labels: dict[str, str] = profile.DOC_PAYMENT_LABELS) -> list[F.Column]:
    """``pay_<m>_vol`` and ``pay_<m>_rev`` for every method the document layout prints."""
    return [_group(F.col(f"_{method}_line"), pair_pattern(label), i).alias(f"pay_{method}_{part}")
            for method, label in labels.items() for i, part in ((1, "vol"), (2, "rev"))]


def classify_documents(docs: DataFrame) -> DataFrame:
    return docs.select("file_id", document_product().alias("product"))


def document_dates(docs: DataFrame) -> DataFrame:
    return optional_rows(with_date_texts(docs), [F.col("file_id"), document_date().alias("date")],
                         lambda r: r["date"].isNotNull())


def document_amounts(docs: DataFrame) -> DataFrame:
    return with_sales_lines(docs, {}).select("file_id", *amount_columns())


def document_fallback_totals(docs: DataFrame) -> DataFrame:
    vol, rev = fallback_columns()
    return optional_rows(with_sales_lines(docs, {}), [F.col("file_id"), has_gross_line().alias("gross"),
                                vol.alias("volume"), rev.alias("revenue")],
                         lambda r: ~r["gross"]).drop("gross")


def document_payments(docs: DataFrame,
                      labels: dict[str, str] = profile.DOC_PAYMENT_LABELS) -> DataFrame:
    """One row per file and method whose sales line is printed."""
    wide = with_sales_lines(docs, labels).select("file_id", *payment_columns(labels), *[
        (F.col(f"_{m}_line") != "").alias(f"_has_{m}") for m in labels])
    entries = F.array(*[F.when(F.col(f"_has_{m}"), F.struct(
        F.lit(m).alias("method"), F.col(f"pay_{m}_vol").alias("pay_vol"),
        F.col(f"pay_{m}_rev").alias("pay_rev"))) for m in labels])
    # The outer form keeps the planner from inferring a filter on the entries, which would be
    # pushed below the readings and repeat every search.
    return (wide.select("file_id", F.explode_outer(F.array_compact(entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .select("file_id", "e.method", "e.pay_vol", "e.pay_rev"))


def document_records(docs: DataFrame, report_files: DataFrame) -> DataFrame:
    """One record per document with a date and a volume; revenue may be missing."""
    pays = {f"pay_{m}_{p}" for m in profile.DOC_PAYMENT_LABELS for p in ("vol", "rev")}
    staged = with_sales_lines(with_date_texts(docs)).select(
        "file_id", document_product().alias("product"), document_date().alias("date"),
        has_gross_line().alias("_gross"), *amount_columns(),
        # Most documents have a gross line, and the others alone are searched for fallback totals.
        *[F.when(~has_gross_line(), c).alias(name)
          for c, name in zip(fallback_columns(), ("fb_volume", "fb_revenue"))],
        *payment_columns())
    volume = F.when(F.col("_gross"), F.col("volume")).otherwise(F.col("fb_volume"))
    revenue = F.when(F.col("_gross"), F.col("revenue")).otherwise(F.col("fb_revenue"))
    nothing = F.lit(None).cast("double")
    pay_cols = [F.col(c) if c in pays else nothing.alias(c)
                for c in (f"pay_{m}_{p}" for m in PAY_METHODS for p in ("vol", "rev"))]
    files = report_files.select("file_id", "source_file", file_extension().alias("source_ext"))
    record = optional_rows(
        staged, [F.col("file_id"), F.col("date"), F.col("product"), volume.alias("volume"),
                 revenue.alias("revenue"), F.col("price"), F.col("volume_neto"),
                 F.col("revenue_neto"), *pay_cols, nothing.alias("inv_ventas")],
        lambda r: r["date"].isNotNull() & r["volume"].isNotNull())
    return record.join(files, "file_id", "inner")
