"""Exact decimal means and ratios, rounded once, half away from zero.

Spark's decimal ``avg`` keeps only four extra places, so a later cast would
round twice (a true mean of 0.00499995 would become 0.01). Dividing the exact
decimal sum by the count keeps twenty places for discounts and twelve for prices, beyond
what a mean of a billion rows can differ from a half by, and the final cast
rounds half away from zero (Java's HALF_UP).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE_INT = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_rounded(c: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Aggregate: mean of the non-NULL values, rounded once to ``scale`` places.

    NULL when the group has no non-NULL value, or when the mean does not fit.
    """
    x = _col(c)
    return F.try_divide(F.sum(x), F.count(x)).try_cast(DecimalType(precision, scale))


def _quotient_rounded(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` of two decimals to ``scale`` places, from the exact
    remainder: a division with a fixed number of places would round a first time.
    NULL on a zero or NULL denominator."""
    n = F.abs(numerator) * F.lit(10**scale).cast(DecimalType(scale + 1, 0))
    d = F.nullif(F.abs(denominator), F.lit(0))
    rest = n % d
    whole = ((n - rest) / d).cast(DecimalType(36 - scale, 0)) + (rest + rest >= d).cast("int").cast(DecimalType(1, 0))
    sign = (F.signum(numerator) * F.signum(denominator)).cast(DecimalType(1, 0))
    return whole * sign * F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))


def ratio_rounded(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 2,
    factor: int = 1,
    precision: int = 10,
) -> Column:
    """``factor * numerator / denominator`` rounded once, half away from zero; NULL on a
    zero or NULL denominator, and when the result does not fit.

    Both sides must be decimals; use :func:`share_rounded` for counts.
    """
    num = _col(numerator)
    if factor != 1:
        num = num * F.lit(factor).cast(DecimalType(len(str(factor)), 0))
    return _quotient_rounded(num, _col(denominator), scale).try_cast(DecimalType(precision, scale))


def share_rounded(
    part: Column | str, whole: Column | str, scale: int = 2, precision: int = 10
) -> Column:
    """Percentage ``100 * part / whole`` of two integer counts, in decimal, rounded once."""
    return ratio_rounded(
        _col(part).cast(_WIDE_INT), _col(whole).cast(_WIDE_INT), scale, 100, precision
    )


def round_half_away(c: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Round a decimal value half away from zero to ``scale`` places; NULL when it does
    not fit."""
    return _col(c).try_cast(DecimalType(precision, scale))
