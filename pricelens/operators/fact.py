"""The price fact: one row per loadable snapshot, keyed by the six dimensions.

A snapshot is loadable when its date is valid and its category, model,
platform, condition and stock status are all present (the sale event always
is, blank events being the no-event label). Dimension keys are resolved by
size-checked lookups (see :mod:`pricelens.functions.joins`), so the fact
itself is never shuffled while the dimensions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import month_diff
from pricelens.functions.joins import lookup
from pricelens.operators import duckdb_sql as q
from pricelens.schema import FACT_DISCOUNT, LABEL_DIMENSIONS

# Reasons a snapshot is not loaded, in the order they are tested.
DROP_REASONS = (
    ("invalid_date", "snapshot_date"),
    ("missing_category", "product_category"),
    ("missing_model", "model_name"),
    ("missing_platform", "platform"),
    ("missing_condition", "condition"),
    ("missing_stock_status", "stock_status"),
)


def loadable(snap: DataFrame) -> DataFrame:
    """Snapshots the fact can load: valid date and every label present."""
    cond = F.lit(True)
    for _, column in DROP_REASONS:
        cond = cond & F.col(column).isNotNull()
    return snap.filter(cond)


def _with_age(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Attach first-seen date (and product key, when ``products`` has one); age
    counts month boundaries."""
    key = ["product_key"] if "product_key" in products.columns else []
    p = products.select(*key, "product_category", "model_name", "first_seen_date")
    joined = lookup(rows, p, ["product_category", "model_name"])
    return joined.withColumn("product_age_month", month_diff("first_seen_date", "snapshot_date"))


def fact_price_snapshot(
    snap: DataFrame, dims: dict[str, DataFrame], carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows: five resolved keys, ``date_key``, product age and the measures
    (discount rounded half away from zero to two places). Repeats and NULL
    measures stay; rows whose labels have no dimension member drop.

    ``carry`` names extra columns of ``snap`` to keep after the measures.
    """
    rows = _with_age(loadable(snap), dims["dim_product"])
    for dimension, (column, key, name) in LABEL_DIMENSIONS.items():
        members = dims[dimension].select(F.col(name).alias(column), key)
        rows = lookup(rows, members, [column])
    return rows.select(
        F.col("snapshot_date").alias("date_key"),
        "product_key",
        "platform_key",
        "condition_key",
        "sale_event_key",
        "stock_status_key",
        "product_age_month",
        "launch_price_usd",
        "launch_price_inr",
        "current_price_usd",
        "current_price_inr",
        F.col("discount_pct").try_cast(FACT_DISCOUNT).alias("discount_pct"),
        "rating",
        "reviews_count",
        *carry,
    )


STAR_COLUMNS = (
    "snapshot_date",
    "year",
    "quarter_number",
    "month_number",
    "product_category",
    "model_name",
    "platform_name",
    "condition_name",
    "sale_event_name",
    "stock_status_name",
    "product_age_month",
    "launch_price_usd",
    "current_price_usd",
    "discount_pct",
)


def _star_select(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return df.select(
        d.alias("snapshot_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        "product_category",
        "model_name",
        "platform_name",
        "condition_name",
        "sale_event_name",
        "stock_status_name",
        "product_age_month",
        "launch_price_usd",
        "current_price_usd",
        F.col("discount_pct").try_cast(FACT_DISCOUNT).alias("discount_pct"),
    )


def star_price_snapshot(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows joined back to their dimensions: calendar parts of the date, the
    six labels, age, launch and current price and discount."""
    rows = lookup(
        fact,
        dims["dim_product"].select("product_key", "product_category", "model_name"),
        ["product_key"],
    )
    for dimension, (_, key, name) in LABEL_DIMENSIONS.items():
        rows = lookup(rows, dims[dimension].select(key, name), [key])
    return _star_select(rows, "date_key")


def star_from_snapshots(snap: DataFrame, products: DataFrame) -> DataFrame:
    """The star rows of a fact built from ``snap`` with dimensions built from the
    same ``snap``: such dimensions hold every label of every loadable row, so
    resolving keys and joining them back returns the row's own labels. This
    skips the four label lookups and reads the labels directly.

    ``products`` carries ``first_seen_date`` per (category, model), as the
    product dimension of that build or :func:`product_seen_dates` give it.
    """
    rows = _with_age(loadable(snap), products)
    return _star_select(
        rows.withColumnsRenamed(
            {
                "platform": "platform_name",
                "condition": "condition_name",
                "sale_event": "sale_event_name",
                "stock_status": "stock_status_name",
            }
        ),
        "snapshot_date",
    )


def dropped_rows_by_reason(snap: DataFrame) -> DataFrame:
    """How many snapshots the fact load drops, by the first failing reason; all six
    reasons are listed, with 0 where none applies."""
    reason = F.lit(None).cast("string")
    for name, column in reversed(DROP_REASONS):
        reason = F.when(F.col(column).isNull(), F.lit(name)).otherwise(reason)
    counts = snap.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == F.lit(name)).alias(name) for name, _ in DROP_REASONS]
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in DROP_REASONS)
    return counts.select(
        F.expr(f"stack({len(DROP_REASONS)}, {stacked}) AS (reason, row_count)")
    )


# Reference SQL (DuckDB) for the fact rows of a build from the snapshots alone.
_SEEN_SQL = """
seen AS (
    SELECT product_category, model_name, min(snapshot_date) AS first_seen_date
    FROM snap
    WHERE product_category IS NOT NULL AND model_name IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
)"""

STAR_PRICE_SNAPSHOT_SQL = f"""{q.SNAP_CTE},{_SEEN_SQL}
SELECT s.snapshot_date, CAST(year(s.snapshot_date) AS INTEGER) AS year,
       CAST(quarter(s.snapshot_date) AS INTEGER) AS quarter_number,
       CAST(month(s.snapshot_date) AS INTEGER) AS month_number,
       s.product_category, s.model_name, s.platform AS platform_name,
       s."condition" AS condition_name, s.sale_event AS sale_event_name,
       s.stock_status AS stock_status_name,
       {q.month_diff('seen.first_seen_date', 's.snapshot_date')} AS product_age_month,
       s.launch_price_usd, s.current_price_usd,
       CAST(s.discount_pct AS DECIMAL(10,2)) AS discount_pct
FROM snap s JOIN seen USING (product_category, model_name)
WHERE s.snapshot_date IS NOT NULL AND s.platform IS NOT NULL AND s."condition" IS NOT NULL
  AND s.stock_status IS NOT NULL
"""

STAR_CTE = f"WITH star AS ({STAR_PRICE_SNAPSHOT_SQL})"

DROPPED_ROWS_BY_REASON_SQL = f"""{q.SNAP_CTE},
r AS (
    SELECT CASE WHEN snapshot_date IS NULL THEN 'invalid_date'
                WHEN product_category IS NULL THEN 'missing_category'
                WHEN model_name IS NULL THEN 'missing_model'
                WHEN platform IS NULL THEN 'missing_platform'
                WHEN "condition" IS NULL THEN 'missing_condition'
                WHEN stock_status IS NULL THEN 'missing_stock_status' END AS reason
    FROM snap
),
reasons(reason) AS (VALUES ('invalid_date'), ('missing_category'), ('missing_model'),
                           ('missing_platform'), ('missing_condition'), ('missing_stock_status'))
SELECT reasons.reason, count(r.reason) AS row_count
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
"""
