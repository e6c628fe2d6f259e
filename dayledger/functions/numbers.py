"""Lenient number parsing of cell and document text, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.text import strip_unicode

# A whole string that reads as a plain decimal: sign, digits, optional point, optional exponent.
WHOLE_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The first number-looking run inside other text.
EMBEDDED_NUMBER = r"-?\d[\d,]*\.?\d*"
DIGIT = r"\d"


def parse_number(text: Column) -> Column:
    """Number read from text: NBSP and commas removed, the whole string tried as a decimal,
    else the first embedded number with its commas removed, else null. Texts without a digit,
    such as most labels, are told at once."""
    no_nbsp = F.replace(text, F.lit(" "), F.lit(""))
    whole = strip_unicode(F.replace(no_nbsp, F.lit(","), F.lit("")))
    embedded = F.regexp_replace(F.regexp_extract(no_nbsp, EMBEDDED_NUMBER, 0), ",", "")
    return F.when(text.rlike(DIGIT), F.when(whole.rlike(WHOLE_DECIMAL), whole.try_cast("double"))
                  .when(embedded != "", embedded.try_cast("double")))


def cell_number(kind: Column, text: Column, num: Column) -> Column:
    """Numeric value of a decoded cell: number cells as stored, others parsed from their text
    (so a date cell yields its year)."""
    return F.when(kind == "number", num).otherwise(parse_number(text))


def comma_number(text: Column) -> Column:
    """A matched numeric token with thousands commas removed."""
    return F.regexp_replace(text, ",", "").try_cast("double")
