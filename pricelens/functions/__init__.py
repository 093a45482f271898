"""Column expressions shared by the operators: exact rounded means, strict parsing,
calendar arithmetic and size-checked dimension lookups."""

from pricelens.functions.dates import month_diff, parse_iso_date
from pricelens.functions.rounding import mean_rounded, ratio_rounded
from pricelens.functions.text import clean_label, parse_decimal, parse_long

__all__ = [
    "clean_label",
    "mean_rounded",
    "month_diff",
    "parse_decimal",
    "parse_iso_date",
    "parse_long",
    "ratio_rounded",
]
