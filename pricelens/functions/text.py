"""Strict parsing of captured text: labels, decimal numerals and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal numeral: optional sign, digits, optional point and digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A plain integer numeral: optional sign and digits.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; empty text becomes NULL.

    Tabs, inner spaces and case are kept, so ``'phone'`` and ``'Phone'`` differ.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def _is_whole(t: Column, pattern: str) -> Column:
    """Whether all of the text fits ``pattern``, whose ``$`` alone would also match before a final line break."""
    return t.rlike(pattern.replace("$", r"\z"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed text that is a plain decimal numeral, rounded half away from zero to
    ``scale`` places; NULL when unparseable or beyond ``precision`` digits."""
    t = F.trim(_col(c))
    # Where text begins and ends with a digit, the cast takes numerals, exponents and foreign digits
    # only. Few values need the pattern, which costs more than all else. The code generated for a whole
    # row must stay small: Java interprets methods of more than 8000 bytes instead of compiling them.
    ascii_only = F.octet_length(t) == F.length(t)
    plain = (t >= "0") & (F.substring(t, -1, 1) >= "0") & ~t.contains("e") & ~t.contains("E") & ascii_only
    return F.when(plain | _is_whole(t, DECIMAL_NUMERAL), t.try_cast(DecimalType(precision, scale)))


def parse_long(c: Column | str) -> Column:
    """Trimmed text of sign and digits within 64 bits; anything else is NULL
    (``'12.0'`` and ``'1.2k'`` included)."""
    t = F.trim(_col(c))
    return F.when(_is_whole(t, INTEGER_NUMERAL), t.try_cast("bigint"))
