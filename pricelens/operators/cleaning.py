"""Cleaning of raw snapshots: trimmed labels, one no-event label, typed values.

The output of :func:`parse_snapshots` ("snap") is the shared input of every
analysis and of the warehouse load. Nothing is dropped: unusable values become
NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.dates import parse_date
from pricelens.functions.text import clean_label, parse_decimal, parse_long
from pricelens.operators.duckdb_sql import SNAP_SELECT_SQL
from pricelens.schema import LABEL_COLUMNS, NO_EVENT, RAW_COLUMNS


def clean_labels(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Trim the six label columns (U+0020 only) and turn blank labels into NULL.

    Other columns pass through as text; names and row count are unchanged.
    ``carry`` names further columns of ``raw`` to keep.
    """
    return raw.select(
        *[clean_label(c).alias(c) if c in LABEL_COLUMNS else F.col(c) for c in RAW_COLUMNS], *carry
    )


def default_sale_event(df: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Give rows without a sale event the single no-event label.

    Expects cleaned labels, so NULL covers blank text too. An existing label
    such as ``'No Event'`` is kept as it is.
    """
    return df.withColumn("Sale_Event", F.coalesce(F.col("Sale_Event"), F.lit(no_event)))


def _measure(df: DataFrame, name: str, precision: int, scale: int) -> Column:
    """A decimal measure from text (strict numeral parsing) or from a numeric column."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, T.NumericType):
        return F.col(name).try_cast(T.DecimalType(precision, scale))
    return parse_decimal(F.col(name).cast("string"), precision, scale)


def _count(df: DataFrame, name: str) -> Column:
    """A whole count from text (sign and digits only) or from a numeric column
    (a fractional value is NULL, as ``12.5`` would be)."""
    data_type = df.schema[name].dataType
    c = F.col(name)
    if isinstance(data_type, T.IntegralType):
        return c.cast("bigint")
    if isinstance(data_type, T.NumericType):
        return F.when(c == F.floor(c), c.try_cast("bigint"))
    return parse_long(c.cast("string"))


def _date(df: DataFrame, name: str, formats: tuple[str, ...]) -> Column:
    """The snapshot date from text (strict formats) or from a date or timestamp column."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, T.DateType):
        return F.col(name)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return parse_date(F.col(name).cast("string"), formats)


def parse_snapshots(
    raw: DataFrame,
    no_event: str = NO_EVENT,
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Type raw snapshots into snake_case columns, one row per input row.

    The date must be a real calendar date written ``yyyy-MM-dd`` (spaces
    around it are allowed), or in one of ``date_formats`` when a source
    writes dates differently. Measures must be plain numerals; values that do
    not parse or do not fit their type become NULL. The discount keeps four
    places so that both the fact (two places) and the lifecycle rollup (four)
    can be derived from it. A source that already stores dates or numbers
    typed is read by type instead of as text. ``carry`` names further columns of
    ``raw`` to keep after the others.
    """
    labelled = default_sale_event(clean_labels(raw, carry), no_event)
    return labelled.select(
        _date(labelled, "Date", date_formats).alias("snapshot_date"),
        F.col("Product_Category").alias("product_category"),
        F.col("Model_Name").alias("model_name"),
        F.col("Platform").alias("platform"),
        F.col("Condition").alias("condition"),
        F.col("Sale_Event").alias("sale_event"),
        F.col("Stock_Status").alias("stock_status"),
        _measure(labelled, "Launch_Price_USD", 18, 2).alias("launch_price_usd"),
        _measure(labelled, "Launch_Price_INR", 18, 2).alias("launch_price_inr"),
        _measure(labelled, "Current_Price_USD", 18, 2).alias("current_price_usd"),
        _measure(labelled, "Current_Price_INR", 18, 2).alias("current_price_inr"),
        _measure(labelled, "Discount_Pct", 12, 4).alias("discount_pct"),
        _measure(labelled, "Rating", 4, 2).alias("rating"),
        _count(labelled, "Reviews_Count").alias("reviews_count"),
        *carry,
    )


# Reference SQL (DuckDB) for the cleaning steps over the raw table.
READ_SNAPSHOTS_SQL = "SELECT * FROM price_observations"

_LABELS = ("Product_Category", "Model_Name", "Platform", "Condition", "Sale_Event", "Stock_Status")


def _clean_labels_sql(default_event: bool) -> str:
    cols = []
    for c in RAW_COLUMNS:
        if c in _LABELS:
            expr = f"nullif(trim(\"{c}\", ' '), '')"
            if default_event and c == "Sale_Event":
                expr = f"coalesce({expr}, 'None')"
            cols.append(f'{expr} AS "{c}"')
        else:
            cols.append(f'"{c}"')
    return "SELECT " + ", ".join(cols) + " FROM price_observations"


CLEAN_LABELS_SQL = _clean_labels_sql(False)
DEFAULT_SALE_EVENT_SQL = _clean_labels_sql(True)


PARSE_SNAPSHOTS_SQL = SNAP_SELECT_SQL
