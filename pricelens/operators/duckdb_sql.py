"""Building blocks for the reference SQL that restates each query in DuckDB.

The reference SQL is an independent second implementation: it reads the raw
``price_observations`` table and computes the same result with integer
arithmetic, so that a misreading in the Spark code does not repeat itself.
DuckDB's ``avg`` returns a double, which would round ``1.005`` the wrong way,
so means are computed as scaled integer sums rounded half away from zero.
"""

from __future__ import annotations

_NUMERAL = r"[+-]?[0-9]+(\.[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _label(raw: str) -> str:
    return f"nullif(trim({raw}, ' '), '')"


def _decimal(raw: str, precision: int, scale: int) -> str:
    t = f"trim({raw}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUMERAL}') "
        f"THEN try_cast({t} AS DECIMAL({precision},{scale})) END"
    )


# Cleaned snapshots, as parse_snapshots defines them, over the raw table.
SNAP_SELECT_SQL = f"""
SELECT
    CASE WHEN regexp_full_match(trim("Date", ' '), '{_ISO_DATE}')
         THEN try_cast(trim("Date", ' ') AS DATE) END AS snapshot_date,
    {_label('Product_Category')} AS product_category,
    {_label('Model_Name')} AS model_name,
    {_label('Platform')} AS platform,
    {_label('"Condition"')} AS "condition",
    coalesce({_label('Sale_Event')}, 'None') AS sale_event,
    {_label('Stock_Status')} AS stock_status,
    {_decimal('Launch_Price_USD', 18, 2)} AS launch_price_usd,
    {_decimal('Launch_Price_INR', 18, 2)} AS launch_price_inr,
    {_decimal('Current_Price_USD', 18, 2)} AS current_price_usd,
    {_decimal('Current_Price_INR', 18, 2)} AS current_price_inr,
    {_decimal('Discount_Pct', 12, 4)} AS discount_pct,
    {_decimal('Rating', 4, 2)} AS rating,
    CASE WHEN regexp_full_match(trim(Reviews_Count, ' '), '{_INTEGER}')
         THEN try_cast(trim(Reviews_Count, ' ') AS BIGINT) END AS reviews_count
FROM price_observations
"""

SNAP_CTE = f"WITH snap AS ({SNAP_SELECT_SQL})"

_UNITS = {0: "1", 2: "0.01", 4: "0.0001", 6: "0.000001"}


def round_div(num: str, den: str) -> str:
    """Integer quotient ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL "
        f"ELSE sign(({num})) * ((2 * abs(({num})) + ({den})) // (2 * ({den}))) END)"
    )


def scaled(units: str, scale: int, precision: int = 10) -> str:
    """Turn an integer count of 10^-scale units into DECIMAL(precision, scale)."""
    return f"CAST(CAST({units} AS HUGEINT) * {_UNITS[scale]} AS DECIMAL({precision},{scale}))"


def as_units(expr: str, scale: int) -> str:
    """A decimal with at most ``scale`` places as an integer count of 10^-scale units."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def mean(expr: str, in_scale: int, out_scale: int = 2, precision: int = 10) -> str:
    """Exact mean of the non-NULL values of ``expr`` (at most ``in_scale`` places),
    rounded once, half away from zero, to ``out_scale`` places."""
    total = f"sum({as_units(expr, in_scale)})"
    n = f"count({expr})"
    if out_scale >= in_scale:
        num, den = f"({total} * {10 ** (out_scale - in_scale)})", n
    else:
        num, den = total, f"({n} * {10 ** (in_scale - out_scale)})"
    return scaled(round_div(num, den), out_scale, precision)


def share(part: str, whole: str, scale: int = 2) -> str:
    """``100 * part / whole`` of two integer counts, rounded half away from zero."""
    return scaled(round_div(f"(CAST({part} AS HUGEINT) * {100 * 10 ** scale})", whole), scale)


def ratio(num: str, den: str, num_scale: int, den_scale: int, factor: int = 1, scale: int = 2) -> str:
    """``factor * num / den`` of two decimals, rounded half away from zero to ``scale``."""
    n = f"({as_units(num, num_scale)} * {factor * 10 ** (scale + den_scale)})"
    d = f"({as_units(den, den_scale)} * {10 ** num_scale})"
    return scaled(round_div(n, d), scale)


def month_diff(start: str, end: str) -> str:
    """Month boundaries crossed from ``start`` to ``end``."""
    return f"CAST(12 * (year({end}) - year({start})) + month({end}) - month({start}) AS INTEGER)"
