"""Business-date parsing of cells and document text, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.text import strip_unicode

# Text layouts tried in order; each is guarded by an exact shape so the parser cannot accept
# longer years or stray characters. Two-digit years are read as 20yy.
TEXT_DATE_LAYOUTS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "d/M/yy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{2}$", "d-M-yy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "M/d/yy"),
]

# Every layout has a separator between two digits.
DATE_LIKE = r"\d[-/]\d"


def valid_year(d: Column, min_year: int = profile.MIN_YEAR,
               max_year: int = profile.MAX_YEAR) -> Column:
    return F.year(d).between(min_year, max_year)


def parse_text_date(text: Column, min_year: int = profile.MIN_YEAR,
                    max_year: int = profile.MAX_YEAR) -> Column:
    """Date read from text: cut at the first space or comma, then the first layout giving a
    real date in a valid year.

    Layouts of one shape read the year from the same digits, so checking the year once on the
    first successful parse gives the same answer as checking each layout in turn.
    """
    head = F.regexp_extract(strip_unicode(text), r"^[^ ,]*", 0)
    parsed = F.coalesce(*[F.when(head.rlike(shape), F.try_to_date(head, pattern))
                          for shape, pattern in TEXT_DATE_LAYOUTS])
    return F.when(text.rlike(DATE_LIKE) & valid_year(parsed, min_year, max_year), parsed)


def serial_date(num: Column) -> Column:
    """Spreadsheet serial number to date (truncated; no year check)."""
    origin = F.lit(profile.SERIAL_ORIGIN)
    return F.when(num.between(profile.SERIAL_MIN, profile.SERIAL_MAX),
                  F.date_add(origin, F.floor(num).cast("int")))


def cell_date(kind: Column, text: Column, num: Column, ts: Column,
              min_year: int = profile.MIN_YEAR, max_year: int = profile.MAX_YEAR) -> Column:
    """Calendar date of a decoded cell: date cells in valid years, serial numbers, or text."""
    as_date = F.to_date(ts)
    return (F.when(kind == "date", F.when(valid_year(as_date, min_year, max_year), as_date))
             .when(kind == "number", serial_date(num))
             .otherwise(parse_text_date(text, min_year, max_year)))
