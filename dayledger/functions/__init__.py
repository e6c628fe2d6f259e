"""Column expressions shared by the operators."""

from dayledger.functions.calendar import month_key, month_start, shift_month_key
from dayledger.functions.dates import cell_date, parse_text_date, serial_date
from dayledger.functions.numbers import cell_number, comma_number, parse_number
from dayledger.functions.rounding import pct_change, round_half_even, safe_div
from dayledger.functions.text import fold_text, is_blank, strip_unicode

__all__ = ["cell_date", "cell_number", "comma_number", "fold_text", "is_blank", "month_key",
           "month_start", "parse_number", "parse_text_date", "pct_change", "round_half_even", "safe_div",
           "serial_date", "shift_month_key", "strip_unicode"]
